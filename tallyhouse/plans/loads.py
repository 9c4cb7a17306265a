"""Full loads of the bronze, silver and gold layers. Each load is atomic and audited."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.concurrency import map_concurrently
from tallyhouse.plans import gold, silver
from tallyhouse.plans.audit import Run
from tallyhouse.plans.reports import REPORTS
from tallyhouse.plans.warehouse import (
    AS_OF,
    SILVER_RELEASE,
    Warehouse,
    fact_partition,
    sales_partition,
)
from tallyhouse.schemas import EXTRACTS, LOAD_TIME, SALES
from tallyhouse.sources.layer import Draft, Layer
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.tables import TableReader

# Names of the sales amount column across the warehouse tables.
_SALES_COLUMNS = ("sls_sales", "sales_amount", "total_sales")


def control_totals(df: DataFrame) -> list[Column]:
    """Return aggregates for reconciling layers: ``row_count`` and ``total_sales`` (null without a sales column)."""
    amount = next(
        (F.col(name) for name in _SALES_COLUMNS if name in df.columns),
        F.lit(None).cast("bigint"),
    )
    return [F.count("*").alias("row_count"), F.sum(amount).alias("total_sales")]


def with_load_time(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add the same load timestamp to every row, defaulting to the current time."""
    return df.withColumn(LOAD_TIME, F.lit(loaded_at or datetime.now(UTC)))


def repartition_by_month(sales: DataFrame) -> DataFrame:
    """Rebalance cleaned order lines by month partition to avoid small files. Skewed months are split."""
    return (
        sales.withColumn("_month", sales_partition())
        .hint("rebalance", "_month")
        .drop("_month")
    )


@dataclass
class _LayerLoad:
    warehouse: Warehouse
    run: Run
    draft: Draft
    row_count: int = 0

    def write(
        self,
        tables: Iterable[str],
        build: TableReader,
        partitions: Mapping[str, Column] | None = None,
    ) -> None:
        """Build and stage tables concurrently, collecting their control totals during the write."""

        def write_table(table: str) -> int:
            with self.warehouse.audit.step(
                self.run, self.draft.layer.name, table
            ) as step, scratch_scope():
                df, observation = build(table), Observation()
                self.draft.replace(
                    table,
                    df.observe(observation, *control_totals(df)),
                    (partitions or {}).get(table),
                )
                metrics = observation.get
                step.row_count, step.total_sales = (
                    metrics["row_count"],
                    metrics["total_sales"],
                )
            return step.row_count

        counts = map_concurrently(
            self.warehouse.spark, write_table, tables, self.warehouse.concurrent_writes
        )
        self.row_count += sum(counts)


@contextmanager
def _load_transaction(
    warehouse: Warehouse, layer: Layer, run: Run | None
) -> Iterator[_LayerLoad]:
    run = run or Run()
    with warehouse.audit.step(run, layer.name) as step, layer.publishing(
        **asdict(run)
    ) as draft:
        load = _LayerLoad(warehouse, run, draft)
        yield load
        step.row_count = load.row_count


def load_bronze(
    warehouse: Warehouse, extracts: TableReader, run: Run | None = None
) -> None:
    """Overwrite the six bronze tables with typed extracts, such as those from ``CsvSource(...).read``."""
    with _load_transaction(warehouse, warehouse.bronze, run) as load:
        load.write(EXTRACTS, extracts)


def load_silver(
    warehouse: Warehouse,
    as_of: date,
    run: Run | None = None,
    *,
    bronze: TableReader | None = None,
    tables: Iterable[str] = EXTRACTS,
    strict: bool = False,
    loaded_at: datetime | None = None,
) -> None:
    """Overwrite the silver ``tables`` with cleaned data, using the same load timestamp for all of them.

    Raw tables are read from the warehouse's bronze layer unless a ``bronze`` reader is given. In
    ``strict`` mode, any cost or date that cannot be converted fails the load.
    """
    bronze_release, tables = warehouse.bronze.current(), list(tables)
    read_raw = bronze or bronze_release.read
    loaded_at = loaded_at or datetime.now(UTC)

    def clean_table(table: str) -> DataFrame:
        df = silver.clean(table, read_raw(table), as_of, strict)
        return with_load_time(
            repartition_by_month(df) if table == SALES else df, loaded_at
        )

    with _load_transaction(warehouse, warehouse.silver, run) as load:
        # Merges keep their state in auxiliary tables named <table>_<purpose>, which a full load makes obsolete.
        prefixes = tuple(f"{table}_" for table in tables)
        for aux_table in [
            name for name in load.draft.tables if name.startswith(prefixes)
        ]:
            load.draft.drop(aux_table)
        load.write(tables, clean_table, {SALES: sales_partition()})
        load.draft.labels |= {
            _bronze_release_label(table): None if bronze else bronze_release.number
            for table in tables
        }


def _bronze_release_label(table: str) -> str:
    return f"bronze_release_of_{table}"


def is_silver_up_to_date(warehouse: Warehouse, table: str) -> bool:
    """Return whether a silver table was loaded from the current bronze release."""
    return (
        warehouse.silver.current().labels.get(_bronze_release_label(table))
        == warehouse.bronze.current().number
    )


def publish_gold(warehouse: Warehouse, as_of: date, run: Run | None = None) -> None:
    """Publish both dimensions, the fact table and both reports, all built from the same silver release.

    Surrogate keys are regenerated, so the keys preserved by incremental updates are discarded.
    """
    silver_release = warehouse.silver.current()
    with _load_transaction(warehouse, warehouse.gold, run) as load:
        read_silver = silver_release.read
        read_staged = load.draft.read
        load.draft.labels |= {
            SILVER_RELEASE: silver_release.number,
            AS_OF: as_of.isoformat(),
        }
        for derived_table in load.draft.tables.keys() - gold.GOLD_SOURCES.keys():
            load.draft.drop(derived_table)

        def build_dimension(name: str) -> DataFrame:
            return gold.DIMENSIONS[name].build(read_silver)

        def build_fact(_: str) -> DataFrame:
            return gold.fact_sales(
                read_silver(SALES),
                read_staged("dim_products"),
                read_staged("dim_customers"),
            )

        def build_report(name: str) -> DataFrame:
            build, dimension = REPORTS[name]
            return build(read_staged("fact_sales"), read_staged(dimension), as_of)

        load.write(gold.DIMENSIONS, build_dimension)
        load.write([gold.FACT], build_fact, {gold.FACT: fact_partition()})
        load.write(REPORTS, build_report)
