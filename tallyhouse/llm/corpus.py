"""Document helpers, including the keys used to join narrow results back to their documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def document_key(*extra_columns: str) -> Column:
    """Build a row's join ``key`` from its ``doc_id`` and a digest of its text and any extra columns.

    The digest distinguishes rows with null or duplicate IDs. Unlike a row number, the key is deterministic
    across task retries.
    """
    hash_inputs = [
        expr
        for name in ("text", *extra_columns)
        for expr in (F.col(name), F.isnull(name))
    ]
    # Cast to the exact type of a stored key so that joins on it can reuse the existing partitioning.
    return (
        F.struct("doc_id", F.xxhash64(*hash_inputs))
        .cast("struct<doc_id: bigint, digest: bigint>")
        .alias("key")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on :func:`document_key` against the ``key`` column of ``excluded_keys``."""
    key_col = unique_column_name(docs, "key")
    return docs.join(
        excluded_keys.select(F.col("key").alias(key_col)),
        document_key() == F.col(key_col),
        "left_anti",
    )


def deduplicate_documents(docs: DataFrame, key: Column, key_col: str) -> DataFrame:
    """Keep one row per ``key``, added as the column ``key_col``. Duplicates are reduced map-side before the shuffle."""
    rank_col = unique_column_name(docs, "rank")
    sort_columns = [
        f"`{column.replace('`', '``')}`" for column in docs.columns if column != "text"
    ]
    key_window = Window.partitionBy(key_col).orderBy(
        F.struct(*sort_columns).cast("string")
    )
    return (
        docs.withColumn(key_col, key)
        .withColumn(rank_col, F.row_number().over(key_window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
