"""Helpers for building small tables and comparing results."""

import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tallyhouse.schemas import SOURCE_TABLES
from tallyhouse.sources.tables import literal_table


def create_source_df(
    spark: SparkSession, table: str, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with a source table's schema, filling missing fields with null."""
    schema = SOURCE_TABLES[table]
    return literal_table(
        spark,
        ([record.get(name) for name in schema.names] for record in records),
        schema.toDDL(),
    )


def write_source_table(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows as one Parquet file with a source table's schema."""
    schema = to_arrow_schema(SOURCE_TABLES[table])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_source_tables(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every source table to a folder. Tables missing from ``tables`` are written empty."""
    for table in SOURCE_TABLES:
        write_source_table(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return _arrow_to_tuples(df.toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan, including adaptive query execution (AQE) changes once it has run."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_non_float_key)
    expected_rows = sorted(
        collect_rows(expected) if isinstance(expected, DataFrame) else expected,
        key=_non_float_key,
    )
    for row, other in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} is not {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with the source tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the result of :func:`run_sql` as plain tuples."""
    return _arrow_to_tuples(run_sql(data_dir, query))


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of a DuckDB query."""
    expected = run_sql(data_dir, query)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    ), expected.schema
    try:
        assert_same_rows(actual, _arrow_to_tuples(expected))
    except AssertionError as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in a DataFrame's final stage."""
    return [
        count for _, count in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
