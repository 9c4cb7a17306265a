"""Ingestion jobs for raw CSV text stored as one row per line.

A delivery is a full set of the six extracts under one ``delivery_date``. It can be loaded atomically,
or line by line with invalid lines quarantined.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.concurrency import map_concurrently
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.audit import Run
from tallyhouse.plans.loads import load_bronze
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schemas import EXTRACTS
from tallyhouse.sources.layer import Layer, Release
from tallyhouse.sources.lines import (
    LINEAGE_COLUMNS,
    accepted_rows,
    validate_lines,
    delivery_dates,
    is_header,
    rejected_lines,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import literal_table

logger = logging.getLogger(__name__)

QUARANTINE = "quarantine"

_UNKNOWN_EXTRACT = "unknown"
_OUTCOME_SCHEMA = (
    "delivery_date date, table_name string, status string, delivered_rows bigint, visible_rows bigint, "
    "visible_delivery date"
)


class InvalidDeliveryError(ValueError):
    """Raised when a delivery contains an invalid line or is missing an extract."""


def _overwrite_deliveries(
    layer: Layer, lines: DataFrame, tables: Mapping[str, DataFrame]
) -> None:
    """Write tables partitioned by delivery, overwriting the partitions of the deliveries in ``lines``."""
    deliveries = delivery_dates(lines)
    with layer.publishing() as draft:

        def overwrite_partitions(table: str) -> None:
            draft.drop_partitions(table, deliveries)
            draft.append(table, tables[table], F.col("delivery_date").alias("delivery"))

        map_concurrently(layer.spark, overwrite_partitions, tables)


def quarantine_bad_lines(layer: Layer, lines: DataFrame) -> None:
    """Write every invalid line, with its rejection reason, to the layer's ``QUARANTINE`` table."""
    _overwrite_deliveries(
        layer, lines, {QUARANTINE: rejected_lines(validate_lines(lines))}
    )


def store_extract_rows(layer: Layer, lines: DataFrame, table: str) -> None:
    """Write one extract's valid lines to ``table`` as typed rows, and its invalid lines to ``<table>_quarantine``.

    Rows retain their file, line and delivery lineage. Reloading a delivery overwrites only its own rows.
    """
    extract_lines = lines.filter(F.col("target_table") == table)
    validated = validate_lines(extract_lines)
    tables = {
        table: accepted_rows(validated, table),
        f"{table}_{QUARANTINE}": rejected_lines(validated),
    }
    _overwrite_deliveries(layer, extract_lines, tables)


def _list_delivery_errors(extract_stats: Mapping[str, Row]) -> list[str]:
    missing = [
        f"{table} is missing" for table in EXTRACTS if table not in extract_stats
    ]
    invalid = [
        f"{table} has {stats.bad_lines} bad lines, such as {stats.example}"
        for table, stats in extract_stats.items()
        if stats.bad_lines
    ]
    return missing + invalid


def _load_delivery(
    warehouse: Warehouse,
    validated: DataFrame,
    day: date,
    extract_stats: Mapping[str, Row],
) -> None:
    run = Run(request=f"delivery {day}")
    if errors := _list_delivery_errors(extract_stats):
        with warehouse.audit.step(run, warehouse.bronze.name):
            raise InvalidDeliveryError("; ".join(errors))

    def read_extract(table: str) -> DataFrame:
        extract_lines = validated.filter(
            (F.col("delivery_date") == day) & (F.col("extract") == table)
        )
        return accepted_rows(extract_lines, table).drop(*LINEAGE_COLUMNS)

    load_bronze(warehouse, read_extract, run)


def _row_counts(release: Release) -> dict[str, int]:
    table_names = union_all(
        release.read(table).select(F.lit(table).alias("table")) for table in EXTRACTS
    )
    return dict(table_names.groupBy("table").count().collect())


def load_deliveries(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Load deliveries into bronze, oldest first. An invalid one is audited and leaves the last valid one visible.

    Returns one row per delivery and table with the load status, the delivered row count, the row count visible
    afterwards, and the latest of these deliveries loaded so far. Lines are validated once and partitioned by
    delivery and extract, so each load reads only its own partitions.
    """
    target = F.col("target_table")
    extract = F.when(target.isin(*EXTRACTS), target).otherwise(_UNKNOWN_EXTRACT)
    validated = validate_lines(lines).withColumn("extract", extract)
    validated = materialize(validated, partition_by=["delivery_date", "extract"])
    example = F.when(
        F.isnotnull("reason"),
        F.format_string("%s:%d (%s)", "file_name", "line_no", "reason"),
    )
    summary = validated.groupBy("delivery_date", "extract").agg(
        F.count_if(~is_header()).alias("records"),
        F.count("reason").alias("bad_lines"),
        F.min(example).alias("example"),
    )
    deliveries: dict[date, dict[str, Row]] = defaultdict(dict)
    for stats in summary.collect():
        deliveries[stats.delivery_date][stats.extract] = stats

    outcomes = []
    visible_counts = _row_counts(warehouse.bronze.current())
    visible_day = None
    for day, extract_stats in sorted(deliveries.items()):
        try:
            _load_delivery(warehouse, validated, day, extract_stats)
            visible_counts, visible_day = _row_counts(warehouse.bronze.current()), day
        except InvalidDeliveryError as error:
            logger.warning("Delivery %s was not loaded: %s", day, error)
        status = "loaded" if visible_day == day else "failed"
        for table in EXTRACTS:
            delivered_count = (
                extract_stats[table].records if table in extract_stats else 0
            )
            outcomes.append(
                (
                    day,
                    table,
                    status,
                    delivered_count,
                    visible_counts.get(table, 0),
                    visible_day,
                )
            )
    return literal_table(warehouse.spark, outcomes, _OUTCOME_SCHEMA)
