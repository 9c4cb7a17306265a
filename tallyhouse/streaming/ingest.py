"""Streaming CSV ingestion: valid lines go to bronze tables, invalid lines to a quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.concurrency import map_concurrently
from tallyhouse.operators.joins import union_labelled
from tallyhouse.plans.deliveries import QUARANTINE
from tallyhouse.schemas import EXTRACTS
from tallyhouse.sources.layer import Draft, Layer
from tallyhouse.sources.lines import (
    LINEAGE_COLUMNS,
    accepted_rows,
    validate_lines,
    is_header,
    rejected_lines,
)
from tallyhouse.streaming.sinks import append_batch, publish_batches

HEADERS = "headers"

_DESTINATIONS = (*EXTRACTS, QUARANTINE, HEADERS)


def _rows_for_destination(destination: str, checked: DataFrame) -> DataFrame:
    if destination == QUARANTINE:
        return rejected_lines(checked)
    if destination == HEADERS:
        return checked.filter(is_header()).select(
            *LINEAGE_COLUMNS, "target_table", "raw_line"
        )
    return accepted_rows(checked, destination)


def _route_lines(draft: Draft, checked: DataFrame) -> None:
    def append_to_table(table: str) -> None:
        append_batch(draft, table, _rows_for_destination(table, checked))

    checked.persist()
    try:
        map_concurrently(draft.layer.spark, append_to_table, _DESTINATIONS)
    finally:
        checked.unpersist()


def ingest_lines(
    lines: DataFrame, layer: Layer, interval: str | None = None
) -> StreamingQuery:
    """Route each line to exactly one table: its extract's table (typed), or ``QUARANTINE`` or ``HEADERS`` (raw).

    All rows keep their lineage columns, and each micro-batch is committed atomically across all tables.
    """
    return publish_batches(
        validate_lines(lines), layer, _route_lines, "append", interval
    )


def file_summary(layer: Layer) -> DataFrame:
    """Return the stored accepted and rejected row counts and the first rejected line number for each ingested file."""
    release = layer.current()
    lines_by_table = {
        table: release.read(table).select("file_name", "line_no")
        for table in _DESTINATIONS
    }
    rejected_line_no = F.when(F.col("table") == QUARANTINE, F.col("line_no"))
    by_file = union_labelled(lines_by_table, "table").groupBy("file_name")
    return by_file.agg(
        F.count_if(F.col("table").isin(*EXTRACTS)).alias("accepted_rows"),
        F.count(rejected_line_no).alias("rejected_rows"),
        F.min(rejected_line_no).alias("first_bad_line"),
    )
