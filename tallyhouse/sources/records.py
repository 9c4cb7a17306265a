"""Reassemble multiline CSV records from lines, so that files with embedded newlines remain splittable.

A line with an odd number of quotes is a boundary ("edge" in column names): it opens or closes a multiline value.
Which one depends on the number of preceding boundaries in the file, computed from those in the same input split
plus a total for each earlier split. Only the lines between a pair of boundaries are merged, and only after both
have been validated, so an unclosed quote fails the read instead of consuming the rest of the file.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.lines import QUOTED_TEXT_PATTERN
from tallyhouse.sources.scratch import materialize, materialize_with_metric

MAX_RECORD_LINES = 100_000

# A carriage return counts as data only inside quotes.
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|[^",\r]*+)'
_OPENING_QUOTE_PATTERN = rf'\A(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'
_CLOSING_QUOTE_PATTERN = rf'\A{QUOTED_TEXT_PATTERN}"(?:,{FIELD_PATTERN})*+\r?\z'

_SPLIT_KEYS = ["file", "split"]


class MalformedExtractError(ValueError):
    """Raised when an extract does not consist of a header followed by well-formed records."""


def _has_unbalanced_quotes() -> Column:
    line = F.col("line")
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def _numbered(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` with its ``file``, ``line_no`` and the boundary count of prior splits, ``earlier_edges``."""
    # Input splits can differ between scans, so materialize the lines with their positions from a single scan.
    position_cols = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    lines = materialize(
        text_df.select(*position_cols, "value").toDF(*_SPLIT_KEYS, "id", "line")
    )
    split_stats = lines.groupBy(*_SPLIT_KEYS).agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("lines"),
        F.count_if(_has_unbalanced_quotes()).alias("edges"),
    )

    def sum_prior_splits(count_col: str) -> Column:
        return F.sum(count_col).over(
            Window.partitionBy("file").orderBy("split")
        ) - F.col(count_col)

    line_offset = (sum_prior_splits("lines") - F.col("first_id") + 1).alias("shift")
    offsets = materialize(
        split_stats.select(
            *_SPLIT_KEYS, line_offset, sum_prior_splits("edges").alias("earlier_edges")
        )
    )
    return lines.join(offsets, _SPLIT_KEYS).withColumn(
        "line_no", F.col("id") + F.col("shift")
    )


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Return ``file``, ``line_no`` and the record's ``first`` line number for each line of a multiline record."""
    index = (
        F.col("earlier_edges")
        + F.row_number().over(Window.partitionBy(*_SPLIT_KEYS).orderBy("line_no"))
        - 1
    )
    boundaries = lines.filter(_has_unbalanced_quotes()).withColumn("number", index)
    line = F.col("line")
    is_valid = F.when(
        F.col("number") % 2 == 0, line.rlike(_OPENING_QUOTE_PATTERN)
    ).otherwise(line.rlike(_CLOSING_QUOTE_PATTERN))
    pairs = boundaries.groupBy("file", F.shiftright("number", 1)).agg(
        F.min("line_no").alias("first"),
        F.max("line_no").alias("last"),
        F.count_if(is_valid).alias("sound_edges"),
    )
    is_valid_record = (F.col("sound_edges") == 2) & (
        F.col("last") - F.col("first") < MAX_RECORD_LINES
    )
    line_no = F.explode_outer(
        F.when(is_valid_record, F.sequence("first", "last"))
    ).alias("line_no")
    first_error = F.min(
        F.when(F.isnull("line_no"), F.format_string("%s, line %12d", "file", "first"))
    )
    multiline_df, error_location = materialize_with_metric(
        pairs.select("file", "first", line_no), first_error
    )
    if error_location:
        raise MalformedExtractError(
            f"{' '.join(error_location.split())} has a stray or unclosed quote"
        )
    return multiline_df


def assemble_records(text_df: DataFrame) -> DataFrame:
    """Assemble text split at line feeds into one row per ``record``, with its ``file`` and starting ``line_no``.

    Raises ``MalformedExtractError`` on a stray quote or one that is not closed within ``MAX_RECORD_LINES``.
    All other record validation is left to the caller.
    """
    lines = _numbered(text_df)
    multiline_df = _find_multiline_record_lines(lines)
    join_keys = ["file", "line_no"]
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    merged_df = (
        lines.join(multiline_df, join_keys)
        .groupBy("file", "first")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    # With an anti-join, Spark would push the caller's checks below the join and apply them to partial records.
    single_line_df = lines.join(multiline_df, join_keys, "left").select(
        *join_keys, F.when(F.isnull("first"), F.col("line")).alias("record")
    )
    return single_line_df.filter(F.isnotnull("record")).union(merged_df)
