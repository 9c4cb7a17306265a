"""Allow or block URLs by host and path rules, with exact results and without joining or shuffling the pages.

A rule matches URLs on its host or any subdomain whose path starts with the rule's path. Rules have few distinct
shapes, where a shape is a (host label count, path length) pair. Truncating a URL to each shape gives the keys of
all rules that could match it. These candidate keys, across the whole corpus, form the universe of a Bloom filter
cascade, which identifies the actual rules among them with no false positives or negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bloom_cascade import build_cascade
from tallyhouse.llm.corpus import sanitize_text
from tallyhouse.sources.scratch import materialize, materialize_with_metric

VERDICTS = ("allow", "block")

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's ``host``, with ASCII letters lowercased, and its ``path``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#`` and includes any port. The path runs from
    there up to ``?`` or ``#``. Both are empty if the URL has no ``://``.
    """
    return _lower_ascii(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias(
        "host"
    ), F.regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path")


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Validate each rule and return its ``key``, formatted as ``<verdict> <host><path>``, and its ``shape``."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        F.col("verdict").isin(*VERDICTS)
        & host.rlike(r"\A[^/?#]+\z")
        & path.rlike(r"\A(/[^?#]*)?\z")
    )
    validation_error = F.raise_error(
        F.concat_ws(" ", F.lit("Not a URL rule:"), "verdict", "host", "path")
    )
    key = F.when(is_valid, F.concat("verdict", F.lit(" "), host, path)).otherwise(
        validation_error
    )
    shape = F.struct(
        F.size(F.split(host, r"\.")).alias("labels"), F.length(path).alias("characters")
    )
    return rules.select(key.alias("key"), shape.alias("shape"))


def _build_candidate_keys(shapes: list[tuple[int, int]]) -> Column:
    """Build the keys of all possible rules of the given shapes that would match a row's ``host`` and ``path``."""
    host, path = F.col("host"), F.col("path")

    def truncate_url(label_count: Column, path_length: Column) -> Column:
        return F.concat(
            F.call_function("substring_index", host, F.lit("."), -label_count),
            F.left(path, path_length),
        )

    label_counts, path_lengths = (
        F.lit([shape[i] for shape in shapes]).cast("array<int>") for i in (0, 1)
    )
    rules = F.array_distinct(F.zip_with(label_counts, path_lengths, truncate_url))
    return F.flatten(
        F.transform(
            rules,
            lambda rule: F.array(*(F.concat(F.lit(f"{v} "), rule) for v in VERDICTS)),
        )
    )


def _highest_priority_key(keys: Column) -> Column:
    """Return the longest key, breaking ties by preferring block rules and then the longest host."""

    def priority(key: Column) -> Column:
        host_length = F.length(F.substring_index(key, "/", 1))
        return F.struct(
            F.length(key), key.startswith("block"), host_length, key.alias("key")
        )

    return F.array_max(F.transform(keys, priority))["key"]


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_cascade: int = 10_000_000,
) -> DataFrame:
    """Return each row's ``page_id``, the ``host`` and ``path`` of its ``url``, the applied ``rule`` and ``verdict``.

    ``rules`` has a ``verdict`` ('allow' or 'block'), a ``host`` and a ``path`` (null or empty to match a whole
    site). An invalid rule fails the job. The longest matching rule applies, and 'block' takes precedence in a tie.
    If no rule matches, as for a null URL or one without ``://``, the rule is null and the verdict is ``default``.
    Duplicate rules count once, and duplicate pages each produce a row.

    One cascade of under 80 MB is broadcast per ``rules_per_cascade`` rules, so larger rule sets take multiple
    passes. ``pages`` is scanned more than once and must not change between scans.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    rule_keys, num_rules = materialize_with_metric(
        _build_rule_keys(rules), F.count("*")
    )
    candidate_keys = _build_candidate_keys(
        sorted(rule_keys.select("shape.*").distinct().collect())
    )
    num_passes = max(1, -(-num_rules // rules_per_cascade))

    urls = pages.select(
        "page_id",
        *parse_host_and_path(sanitize_text("url")),
        F.lit(None).cast("string").alias("best"),
    )
    for pass_idx in range(num_passes):
        rule_bucket = rule_keys.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_passes)) == pass_idx
        )
        cascade = build_cascade(
            rule_bucket, urls.select(F.explode(candidate_keys).alias("key"))
        )
        matched_keys = cascade.listed_among(pages.sparkSession)(candidate_keys)
        urls = urls.withColumn(
            "best", _highest_priority_key(F.array_append(matched_keys, F.col("best")))
        )
        if pass_idx + 1 < num_passes:
            urls = materialize(urls)

    verdict_and_rule = F.split("best", " ", 2)
    verdict = F.coalesce(verdict_and_rule[0], F.lit(default))
    return urls.select(
        "page_id",
        "host",
        "path",
        verdict_and_rule[1].alias("rule"),
        verdict.alias("verdict"),
    )
