"""Freshness metrics for published gold tables relative to their silver sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.plans.gold import GOLD_SOURCES
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schemas import EXTRACTS, LOAD_TIME
from tallyhouse.sources.tables import literal_table

_COLUMNS = "table_name string, stale_sources array<string>, rows_added bigint, rows_removed bigint, row_count bigint"


def measure_freshness(warehouse: Warehouse) -> DataFrame:
    """Report which silver sources have changed since each gold table was built, with added and removed row counts.

    Rows are compared on all columns except the load timestamp, so an update counts as one addition and one
    removal, and reloading identical rows counts as no change. Only data written since gold was built is scanned,
    and each source's counts are cached until it is written again.
    """
    gold = warehouse.gold.current()
    silver = warehouse.silver.current()
    baseline = warehouse.silver_behind(gold)

    def count_row_changes(source: str) -> tuple[int, int]:
        if silver.tables[source] == baseline.tables[source]:
            return 0, 0
        cache_key = tuple(
            frozenset(release.tables[source].folders())
            for release in (baseline, silver)
        )
        if cache_key not in warehouse.known_changes:
            totals = (
                sum_or_zero(F.greatest(sign * F.col("difference"), F.lit(0)))
                for sign in (1, -1)
            )
            diff_df = silver.changes_since(baseline, source, [LOAD_TIME])
            warehouse.known_changes[cache_key] = tuple(diff_df.agg(*totals).first())
        return warehouse.known_changes[cache_key]

    changes = dict(
        zip(
            EXTRACTS,
            map_concurrently(warehouse.spark, count_row_changes, EXTRACTS),
            strict=True,
        )
    )

    def summarize_table(table: str) -> tuple:
        stale_sources = sorted(
            source for source in GOLD_SOURCES[table] if any(changes[source])
        )
        added, removed = (
            sum(changes[source][index] for source in stale_sources) for index in (0, 1)
        )
        return table, stale_sources, added, removed, gold.read(table).count()

    return literal_table(
        warehouse.spark,
        map_concurrently(warehouse.spark, summarize_table, GOLD_SOURCES),
        _COLUMNS,
    )
