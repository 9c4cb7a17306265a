"""Helpers for building and checking small test corpora. All text is synthetic."""

import re
import string
from collections.abc import Iterable, Sequence
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.definitions import SqlDefinitions
from tallyhouse.sources.tables import literal_table
from tests.support import assert_same_rows

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_NAMES = (
    *"key _key Rank result size position digest block kept fingerprint start count copy host path rule".split(),
    *("a.b", "c`d"),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two ab",
    "\x00 \x1c\x85\u00a0\u2028 x",
    "İSTANBUL ΟΔΟΣ 😀 e\u0301 ß",
)


def generate_random_text(seed: object, num_words: int) -> str:
    """Generate random words. Texts from different seeds share no long substring."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with the given schema, followed by a constant column for each of ``CLASHING_NAMES``."""
    return literal_table(spark, rows, schema).select(
        "*", *(F.lit(name).alias(name) for name in CLASHING_NAMES)
    )


def assert_filtered_rows(
    actual: DataFrame, docs: DataFrame, expected_rows: Iterable[tuple]
) -> None:
    """Assert that filtering a :func:`table` returned the expected rows and preserved all columns."""
    assert actual.columns == docs.columns
    assert_same_rows(actual, [(*row, *CLASHING_NAMES) for row in expected_rows])


def assert_matches_sql_definition(
    actual: DataFrame, query_name: str, **tables: DataFrame
) -> None:
    """Assert that a result has the same schema and rows as the named SQL definition run in DuckDB."""
    with duckdb.connect() as connection:
        for view, df in tables.items():
            connection.register(view, df.toArrow())
        expected = connection.sql(
            SqlDefinitions().statement(query_name)
        ).to_arrow_table()
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, [tuple(row.values()) for row in expected.to_pylist()])
