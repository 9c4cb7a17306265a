"""Storage layout for warehouse layers and metadata, and partitioning for the largest tables."""

import logging
from collections.abc import Callable, Iterable, Mapping
from typing import Self

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.concurrency import CONCURRENT_JOBS
from tallyhouse.plans.audit import Audit, Step
from tallyhouse.plans.gold import FACT, GOLD_SOURCES, StarSchema
from tallyhouse.schemas import EXTRACTS, SALES, SILVER_TABLES
from tallyhouse.sources.layer import Layer, Release
from tallyhouse.sources.scratch import scratch_path

logger = logging.getLogger(__name__)

# Partition value for order lines with a null order date.
UNDATED_PARTITION = 0

# Gold release labels: the source silver release and the as-of date of the reports.
SILVER_RELEASE = "silver_release"
AS_OF = "as_of"


def sales_partition(date_column: str = "sls_order_dt") -> Column:
    """Return the monthly (YYYYMM) partition column for silver sales, so a merge rewrites only a few partitions."""
    return F.coalesce(
        F.year(date_column) * 100 + F.month(date_column), F.lit(UNDATED_PARTITION)
    ).alias("month")


def fact_partition() -> Column:
    """Return the fact table's partition column. Yearly partitions are few enough to write without an extra shuffle."""
    return F.coalesce(F.year("order_date"), F.lit(UNDATED_PARTITION)).alias("year")


class Warehouse:
    """A warehouse stored under a single root directory.

    The three layers are registered in the Spark catalog as the databases ``bronze``, ``silver`` and ``gold``,
    each prefixed with ``catalog_prefix``; pass ``None`` to skip registration. ``concurrent_writes`` limits how
    many tables are written in parallel, and the ``on_step`` callback is invoked for every audit entry.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog_prefix: str | None = "",
        concurrent_writes: int = CONCURRENT_JOBS,
        on_step: Callable[[Step], None] | None = None,
    ):
        def build_layer(
            name: str,
            schemas: Mapping[str, StructType],
            partition_columns: Mapping[str, str],
        ) -> Layer:
            database = None if catalog_prefix is None else catalog_prefix + name
            return Layer(spark, f"{root}/{name}", schemas, database, partition_columns)

        self.spark = spark
        self.root = root
        self.concurrent_writes = concurrent_writes
        self.bronze = build_layer("bronze", EXTRACTS, {})
        self.silver = build_layer("silver", SILVER_TABLES, {SALES: "month"})
        self.gold = build_layer("gold", {}, {FACT: "year"})
        self.checks = self.area("checks")
        self.audit = Audit(spark, f"{root}/audit", on_step)
        # Cached (added, removed) row counts between two sets of silver directories. These are immutable, so never stale.
        self.known_changes: dict[tuple[frozenset[str], ...], tuple[int, int]] = {}

    @classmethod
    def temporary(cls, spark: SparkSession, catalog_prefix: str | None = None) -> Self:
        """Create an empty warehouse in the shared scratch directory, which exists for the application's lifetime."""
        return cls(spark, scratch_path(spark, "warehouse"), catalog_prefix)

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether a silver layer has been published under ``root``."""
        return Layer(spark, f"{root}/silver").current().number > 0

    @property
    def layers(self) -> tuple[Layer, Layer, Layer]:
        """The bronze, silver and gold layers, in load order."""
        return self.bronze, self.silver, self.gold

    def area(self, name: str) -> Layer:
        """Return a storage area for auxiliary tables, such as check results."""
        return Layer(self.spark, f"{self.root}/{name}")

    def stream_area(self, name: str) -> Layer:
        """Return the storage area for a streaming job's tables and checkpoint."""
        return self.area(f"streams/{name}")

    def silver_behind(self, gold_release: Release) -> Release:
        """Return the silver release that ``gold_release`` was built from, or the empty release if not recorded."""
        return self.silver.release(gold_release.labels.get(SILVER_RELEASE, 0))

    def warn_if_stale(self, tables: Iterable[str] = GOLD_SOURCES) -> None:
        """Warn about gold tables whose silver sources were written after gold was published. Reads only metadata."""
        gold = self.gold.current()
        silver = self.silver.current()
        baseline = self.silver_behind(gold)
        rewritten = {
            source
            for source in EXTRACTS
            if silver.tables[source] != baseline.tables[source]
        }
        if stale := [
            table
            for table in tables
            if table in gold.tables and rewritten.intersection(GOLD_SOURCES[table])
        ]:
            logger.warning(
                "Silver has changed since %s of %s were published",
                ", ".join(stale),
                self.gold.path,
            )

    def star(self, years: Iterable[int] | None = None) -> StarSchema:
        """Read the star schema from a single gold release, pruning fact partitions to ``years`` if given."""
        self.warn_if_stale(StarSchema._fields)
        read = self.gold.current().read
        return StarSchema(
            read("dim_customers"), read("dim_products"), read(FACT, years)
        )
