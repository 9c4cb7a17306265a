"""Test that data quality checks detect injected errors and that approximate metrics stay within tolerance."""

import pytest
from pyspark.sql import functions as F
from tallyhouse.definitions import SqlDefinitions
from tallyhouse.operators import checks
from tallyhouse.quality import queries as quality
from tallyhouse.quality.profiles import find_heavy_hitters
from tallyhouse.quality.suites import VERDICTS, Check, CheckError, run_checks
from tallyhouse.schemas import EXTRACTS
from tallyhouse.sources.tables import literal_table
from tests.support import assert_same_rows, collect_rows, run_sql, fetch_sql_rows

sql = SqlDefinitions().statement


@pytest.fixture(params=["odd", "large"])
def data_dir(request, odd_dir, sample_dirs) -> str:
    """Return the directory of the edge-case tables, or of tables large enough to make the sketches approximate."""
    return {"odd": odd_dir, **sample_dirs}[request.param]


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_single_null_key_is_a_violation_but_not_a_duplicate(spark):
    df = literal_table(spark, [(1,), (1,), (2,), (None,)], "id int")
    assert_same_rows(checks.key_violations(df, ["id"]), [(1, 2), (None, 1)])
    assert_same_rows(checks.duplicate_keys(df, ["id"]), [(1, 2)])


def test_rows_with_unmatched_foreign_keys_are_orphans(spark):
    df = literal_table(
        spark,
        [("ok", 1, 1), ("dangling", 9, 1), ("both", None, 9)],
        "name string, a int, b int",
    )
    dimensions = {
        key: literal_table(
            spark, [(1, key), (None, "x")], f"{key} int, {key}_text string"
        )
        for key in "ab"
    }
    assert_same_rows(
        checks.find_orphan_rows(df, dimensions),
        [("dangling", 9, 1, None, "b"), ("both", None, 9, None, None)],
    )


def test_all_checks_run_even_when_some_fail_or_raise(spark, layer):
    suite = [
        Check(
            "broken",
            lambda: spark.range(1).filter(F.raise_error("broken on purpose").isNull()),
        ),
        Check("misspelt", lambda: spark.range(1).select("missing")),
        Check("findings", lambda: spark.range(2)),
        Check("clean", lambda: spark.range(0)),
        Check("values", lambda: spark.range(3), is_profile=True),
    ]
    expected = [
        ("broken", None, "error"),
        ("misspelt", None, "error"),
        ("findings", 2, "fail"),
        ("clean", 0, "pass"),
        ("values", 3, "profile"),
    ]
    with pytest.raises(CheckError, match="(?s)broken on purpose.*Check misspelt"):
        run_checks(suite, layer, run_id="unfinished")
    assert layer.current().labels == {}
    assert_same_rows(layer.read(VERDICTS), expected)
    assert_same_rows(layer.read("findings"), [(0,), (1,)])
    assert_same_rows(run_checks(suite[2:], layer), expected[2:])


def test_column_profile(spark, data_dir):
    profile = {
        row[:2]: row[2:]
        for row in collect_rows(quality.approx_column_profile(spark, data_dir))
    }
    assert len(profile) == 32
    for table in EXTRACTS:
        for column, values in (
            run_sql(data_dir, f"SELECT * FROM {table}").to_pydict().items()
        ):
            strings = [value for value in values if isinstance(value, str)]
            blank_count = sum(not s.strip(" ") for s in strings)
            overlong_count = sum(len(s) > 50 for s in strings)
            *counts, approx_distinct = profile[table, column]
            assert counts == [
                len(values),
                values.count(None),
                blank_count,
                overlong_count,
            ]
            assert is_within_tolerance(approx_distinct, len(set(values) - {None}))


def test_heavy_keys(spark, data_dir):
    expected_sql = """
        SELECT *, count(*) AS lines
        FROM (UNPIVOT (SELECT sls_cust_id::VARCHAR AS sls_cust_id, sls_prd_key FROM crm_sales_details) ON COLUMNS(*))
        GROUP BY ALL HAVING lines * 100 >= (SELECT count(*) FROM crm_sales_details)
    """
    assert_same_rows(
        quality.approx_heavy_keys(spark, data_dir),
        fetch_sql_rows(data_dir, expected_sql),
    )


def test_heavy_hitter_at_threshold_is_found_regardless_of_partitioning(spark):
    row_id = F.col("id")
    df = spark.range(50_000, numPartitions=16).select(
        F.when(row_id % 100 == 0, -1).otherwise(row_id).alias("scattered"),
        F.when(row_id >= 49_500, -2)
        .when(row_id < 499, -3)
        .when(row_id % 2 == 0, row_id)
        .alias("bunched"),
    )
    assert_same_rows(
        find_heavy_hitters(df, df.columns),
        [("scattered", "-1", 500), ("bunched", "-2", 500)],
    )
