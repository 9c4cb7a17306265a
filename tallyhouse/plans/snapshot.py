"""A common query interface for tables read from a published warehouse or derived from a raw snapshot."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import lookup
from tallyhouse.plans import gold, silver
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schemas import LOAD_TIME, SALES
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_source_table

# Default as-of date for snapshots. It is fixed so that ages, recency values and cutoffs are
# reproducible for the same input directory.
SNAPSHOT_DATE = date(2026, 1, 15)


@dataclass(frozen=True)
class Snapshot:
    """A directory with one ``<table>.parquet`` per source table, representing the data on ``as_of``."""

    spark: SparkSession
    data_dir: str
    as_of: date = SNAPSHOT_DATE

    def raw(self, table: str) -> DataFrame:
        """Read a raw source table."""
        return read_source_table(self.spark, self.data_dir, table)

    def silver(self, table: str) -> DataFrame:
        """Read an extract and clean it in lenient mode."""
        return silver.clean(table, self.raw(table), self.as_of)

    def members(self, dimension: gold.Dimension) -> DataFrame:
        """Build a dimension's rows without surrogate keys, avoiding the cost of assigning them."""
        return dimension.profiles(self.silver)

    def sales_and_fact(self) -> tuple[DataFrame, DataFrame]:
        """Return the cleaned order lines and the fact table built from them."""
        return self.silver(SALES), self.star().fact_sales

    def dimension(self, dimension: gold.Dimension) -> DataFrame:
        """Build the given dimension table."""
        return dimension.build(self.silver)

    def arm(self, dimension: gold.Dimension) -> gold.FactDimensionPair:
        """Build the fact table and one dimension. Cheaper than building the full star schema."""
        return gold.build_fact_dimension_pair(self.spark, self.silver, dimension)

    def fact_with(self, dimension: gold.Dimension, attribute: str) -> DataFrame:
        """Build the fact table with one dimension attribute instead of surrogate keys. Cheaper than :meth:`arm`."""
        return gold.build_fact_with_attribute(
            self.spark, self.silver, dimension, attribute
        )

    def star(self) -> gold.StarSchema:
        """Build the star schema. Each call recomputes the surrogate keys, so reuse the result across queries."""
        return gold.build_star(self.spark, self.silver)

    def stored_star(self, fact_columns: Sequence[str]) -> gold.StarSchema:
        """Build the star schema with the fact table projected to ``fact_columns`` and materialized for reuse."""
        star = self.star()
        return star._replace(
            fact_sales=materialize(star.fact_sales.select(*fact_columns))
        )


@dataclass(frozen=True)
class PublishedWarehouse:
    """An adapter that exposes a loaded warehouse through the :class:`Snapshot` interface without recomputation."""

    warehouse: Warehouse

    def raw(self, table: str) -> DataFrame:
        """Read a bronze table."""
        return self.warehouse.bronze.read(table)

    def silver(self, table: str) -> DataFrame:
        """Read a silver table without its load timestamp."""
        return self.warehouse.silver.read(table).drop(LOAD_TIME)

    def members(self, dimension: gold.Dimension) -> DataFrame:
        """Read a published dimension table without its surrogate key."""
        return self.dimension(dimension).drop(dimension.key)

    def sales_and_fact(self) -> tuple[DataFrame, DataFrame]:
        """Return the silver order lines that gold was built from, and the published fact table."""
        gold_release = self.warehouse.gold.current()
        return self.warehouse.silver_behind(gold_release).read(SALES).drop(
            LOAD_TIME
        ), gold_release.read(gold.FACT)

    def dimension(self, dimension: gold.Dimension) -> DataFrame:
        """Read a published dimension table, logging a warning if it is stale."""
        self.warehouse.warn_if_stale([dimension.name])
        return self.warehouse.gold.read(dimension.name)

    def arm(self, dimension: gold.Dimension) -> gold.FactDimensionPair:
        """Read the fact table and one dimension from the same gold release."""
        star = self.star()
        return gold.FactDimensionPair(star.fact_sales, getattr(star, dimension.name))

    def fact_with(self, dimension: gold.Dimension, attribute: str) -> DataFrame:
        """Join one dimension attribute to the published fact table and drop the surrogate keys."""
        joined_df = lookup(*self.arm(dimension), dimension.key, [attribute])
        return joined_df.drop(gold.DIM_CUSTOMERS.key, gold.DIM_PRODUCTS.key)

    def star(self) -> gold.StarSchema:
        """Read the published star schema."""
        return self.warehouse.star()

    def stored_star(self, fact_columns: Sequence[str]) -> gold.StarSchema:
        """Read the published star schema with the fact table projected to ``fact_columns``."""
        star = self.star()
        return star._replace(fact_sales=star.fact_sales.select(*fact_columns))


def open_tables(
    spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE
) -> Snapshot | PublishedWarehouse:
    """Open ``folder`` as a published warehouse if it is a warehouse root, otherwise as a snapshot of raw tables."""
    if Warehouse.exists(spark, folder):
        return PublishedWarehouse(Warehouse(spark, folder, catalog_prefix=None))
    return Snapshot(spark, folder, as_of)
