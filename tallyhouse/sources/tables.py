"""DataFrames from already typed data: Parquet copies of the source tables, and small sets of literal rows."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.schemas import SOURCE_TABLES

# Returns a layer's table by name, whether the layer is stored or derived on the fly.
TableReader = Callable[[str], DataFrame]


def read_source_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a file or a folder, with the table's declared schema."""
    return spark.read.schema(SOURCE_TABLES[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
