"""Detect secrets and distinguish copied examples from likely live credentials. No step runs Python on executors.

Regex patterns only produce candidates, which are then classified with corpus-wide counts. A value shared by many
unrelated owners comes from a tutorial or a test suite, while a high-entropy value with a single owner is probably
real, no matter how many of that owner's repositories contain it. Values are hashed with SHA-256 during the scan, so
no plaintext secret is shuffled or stored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import document_key, sanitize_text
from tallyhouse.operators.joins import join_salted
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose capture ``group`` is the secret value; values shorter than ``min_length`` are dropped.

    Matches of ``base`` patterns are always reported. Other matches are omitted if classified as examples.
    """

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1
    base: bool = False


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        base=True,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", base=True),
    SecretPattern("hex", "[0-9a-f]{24,}", base=True),
    # The published prefixes of GitHub, GitLab, Slack, Stripe, Google and npm tokens.
    SecretPattern(
        "service",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_)[\w-]{20,}",
    ),
    SecretPattern("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretPattern("bearer", r"Bearer\x20++([\w+/.=~-]{20,})", group=1),
    SecretPattern("login", r"://[^\s/:@]++:([^\s/@]{6,}+)@", group=1),
    SecretPattern(
        "private_key",
        r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----([\w+/=\s\\]{40,}+)-----END [A-Z ]++-----",
        group=1,
    ),
)

_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|x{6}|0{8}|12345678"


@dataclass(frozen=True)
class OwnershipConfig:
    """Document ownership columns and the thresholds used to classify candidate secrets.

    A value is widely copied once it reaches both ``min_owners`` and ``min_repositories``. It looks random if its
    total entropy, based on its own character frequencies, is at least ``min_bits``.
    """

    owner: str = "source"
    repository: str = "doc_id"
    min_owners: int = 3
    min_repositories: int = 5
    min_bits: float = 40.0

    def key(self) -> Column:
        """Return the document key, taking the owner and repository into account."""
        return document_key(self.owner, self.repository)


def _extract_matches(text: Column, pattern_index: int, spec: SecretPattern) -> Column:
    """Extract a pattern's leftmost matches, each with its end offset relative to the end of the previous match."""

    def build_match_struct(entry: Column, ordinal: Column) -> Column:
        return F.struct(
            F.lit(pattern_index).alias("kind_number"),
            ordinal.alias("ordinal"),
            (F.length(entry["gap"]) + F.length(entry["match"])).alias("advance"),
            F.length(entry["match"]).alias("length"),
            entry["value"].alias("value"),
        )

    matches, values = (
        F.regexp_extract_all(text, F.lit(spec.pattern), group)
        for group in (0, spec.group)
    )
    entries = F.arrays_zip(
        F.split(text, spec.pattern).alias("gap"),
        matches.alias("match"),
        values.alias("value"),
    )
    return F.when(
        text.rlike(spec.pattern), F.transform(entries, build_match_struct)
    ).otherwise(F.array())


def _total_entropy_bits(value: Column) -> Column:
    """Return a value's length times the Shannon entropy of its characters, in bits."""

    def add_char_entropy(bits: Column, character: Column) -> Column:
        count = F.length(value) - F.length(F.replace(value, character))
        return bits - count * F.log2(count / F.length(value))

    return F.aggregate(
        F.array_distinct(F.regexp_extract_all(value, F.lit("(?s)."), 0)),
        F.lit(0.0),
        add_char_entropy,
    )


def _get_pattern_attribute(attribute: str) -> Column:
    return F.get(
        F.lit([getattr(spec, attribute) for spec in SECRET_PATTERNS]), "kind_number"
    )


def _find_candidates(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    owner_repo = F.struct(
        F.col(ownership.owner).alias("owner"),
        F.col(ownership.repository).alias("repository"),
    )
    texts = docs.select(
        ownership.key(), owner_repo.alias("holder"), sanitize_text().alias("text")
    )
    matches = F.concat(
        *(
            _extract_matches(F.col("text"), index, spec)
            for index, spec in enumerate(SECRET_PATTERNS)
        )
    )
    value = F.col("value")
    derived_cols = {
        "digest": F.unhex(F.sha2(value, 256)),
        "is_long_enough": F.length(value) >= _get_pattern_attribute("min_length"),
        "is_placeholder": value.rlike(_PLACEHOLDER_PATTERN),
        "looks_random": _total_entropy_bits(value) >= ownership.min_bits,
    }
    hashed = (
        texts.select("key", "holder", F.inline(matches))
        .filter(value.isNotNull())
        .withColumns(derived_cols)
        .drop("value")
    )

    # Matches that are too short still contribute to the offsets, so filter them out only after computing those.
    end = F.sum("advance").over(
        Window.partitionBy("key", "kind_number").orderBy("ordinal")
    )
    with_offsets = hashed.distinct().withColumns(
        {"start": end - F.col("length"), "end": end}
    )
    return with_offsets.filter("is_long_enough").drop(
        "is_long_enough", "ordinal", "advance", "length"
    )


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count each value's owners and repositories exactly. Each step pre-aggregates hot keys before its shuffle."""
    repositories = candidates.select("digest", "holder").distinct()
    owners = repositories.groupBy("digest", "holder.owner").count()
    return owners.groupBy("digest").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def find_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start offset and then ``SECRET_PATTERNS`` order.

    A finding has the ``start`` and exclusive ``end`` of the full match in code points, its ``kind``, whether that
    is a ``base`` pattern, the binary ``digest`` of its value, the value's corpus-wide ``n_owners`` and
    ``n_repositories``, and a ``verdict``: 'example' if it is widely copied or an obvious placeholder, otherwise
    'live' if it has high entropy and 'weak' if not. Matches of different patterns may overlap.

    Null and empty texts have no findings. Null owners count as a single owner, and an owner's null repositories
    as a single repository. Duplicate rows are each reported but do not increase the counts.
    """
    candidates = materialize(_find_candidates(docs, ownership))
    with_counts = join_salted(
        candidates, _count_owners_and_repositories(candidates), "digest", F.col("key")
    )
    is_copied = (F.col("n_owners") >= ownership.min_owners) & (
        F.col("n_repositories") >= ownership.min_repositories
    )
    is_example = is_copied | F.col("is_placeholder")
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_random"), "live")
        .otherwise("weak")
        .alias("verdict")
    )
    kind = _get_pattern_attribute("name").alias("kind")
    is_base = _get_pattern_attribute("base").alias("base")
    finding = F.struct(
        "start",
        "kind_number",
        "end",
        kind,
        is_base,
        "digest",
        "n_owners",
        "n_repositories",
        verdict,
    )

    doc_findings = (
        with_counts.filter(is_base | ~is_example)
        .groupBy("key")
        .agg(F.collect_list(finding).alias("findings"))
    )
    sorted_findings = F.transform(
        F.sort_array("findings"), lambda x: x.dropFields("kind_number")
    )
    joined = docs.select(ownership.key()).join(doc_findings, "key", "left")
    return joined.select(
        "key.doc_id", F.coalesce(sorted_findings, F.array()).alias("findings")
    )
