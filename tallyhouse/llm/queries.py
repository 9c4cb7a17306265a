"""Operators with production settings, exposed as ``query(spark, folder)`` over a folder of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    decontamination,
    mixing,
    quality_rules,
    repeats,
    simhash,
    token_store,
)
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.credentials import find_secrets
from tallyhouse.llm.known_licences import common_licences
from tallyhouse.llm.licences import scan_licences
from tallyhouse.llm.url_rules import apply_url_rules
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.tables import literal_table

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the known licences each document matches or declares, and report the most restrictive category."""
    return scan_licences(read_table(spark, folder, "documents"), common_licences(spark))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule. Unmatched pages are allowed."""
    rules = literal_table(spark, URL_RULES, "verdict string, host string, path string")
    return apply_url_rules(read_table(spark, folder, "pages"), rules, default="allow")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts by kind and by verdict (live, weak or example)."""

    def count_findings(field: str, value: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    def format_findings(findings: Column | str) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in ("assign", "access", "hex")),
        F.sha2(
            format_findings(F.filter("findings", lambda finding: finding["base"])), 256
        ).alias("base_sha256"),
        format_findings("findings").alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "weak", "example")
        ),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark item, allowing up to one edit per ten characters."""
    return decontamination.summarize_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of at least 50 bytes that occur in earlier documents, and summarize removals per document."""
    deduplicated = repeats.remove_repeats(
        read_table(spark, folder, "documents"), min_bytes=50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and the results of the base and learned quality rules."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    return quality_rules.evaluate_quality(
        docs, quality_rules.learn_rules(docs, labels)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources with weights 1, 2, 3, 1, ... and report how many words each document contributes."""
    docs = read_table(spark, folder, "documents")
    return mixing.summarize_sampled_words(
        mixing.plan_mix(docs, mixing.build_tiered_schedules(docs))
    )


def store_and_verify(
    docs: DataFrame,
    path: str | None = None,
    tokenizer_dir: str | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """Write a token store, read it back through its index, and return each document's offset and checksum.

    ``path`` defaults to a scratch location that lasts for the application's lifetime. ``tokenizer_dir`` defaults to
    the ``TOKENIZER_DIR`` environment variable. Documents are sorted by id unless ``keep_order`` is set.
    """
    spark = docs.sparkSession
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    path = path or scratch_path(spark, "tokens")
    store = token_store.write_token_store(
        docs, path, tokenizer_path, END_OF_DOCUMENT, keep_order=keep_order
    )
    return store.read(spark).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "copy"
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, read them back by key, and return each document's offset and checksum."""
    return store_and_verify(read_table(spark, folder, "documents"))
