"""Test full loads from CSV extracts: results, failure handling, restarts and the CLI."""

import re
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyhouse import cli
from tallyhouse.definitions import SqlDefinitions
from tallyhouse.plans.audit import Step
from tallyhouse.plans.loads import load_bronze, load_silver
from tallyhouse.plans.refresh import check_warehouse, published_tables, refresh
from tallyhouse.plans.silver import fails_strict_cleaning
from tallyhouse.plans.snapshot import SNAPSHOT_DATE
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality import rules
from tallyhouse.quality.suites import VERDICTS, CheckError
from tallyhouse.schemas import (
    CATEGORIES,
    EXTRACTS,
    LOAD_TIME,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tallyhouse.sources.extracts import CsvSource, write_extract
from tests.support import assert_same_rows, get_physical_plan, collect_rows

GOLD_TABLES = [
    "dim_customers",
    "dim_products",
    "fact_sales",
    "report_customers",
    "report_products",
]
sql = SqlDefinitions().statement


class SimulatedCrash(Exception):
    """Raised to simulate a run being killed."""


def stop_inside_silver(step: Step) -> None:
    if (step.layer, step.table_name, step.status) == ("silver", PRODUCTS, "loaded"):
        raise SimulatedCrash


def export_snapshot_to_csv(snapshot, folder: Path) -> CsvSource:
    source = CsvSource(snapshot.spark, str(folder))
    for table in EXTRACTS:
        write_extract(snapshot.raw(table), source.path(table))
    return source


def run_interrupted_refresh(warehouse: Warehouse, source: CsvSource) -> None:
    crashing_warehouse = Warehouse(
        warehouse.spark,
        warehouse.root,
        None,
        concurrent_writes=1,
        on_step=stop_inside_silver,
    )
    with pytest.raises(SimulatedCrash):
        refresh(crashing_warehouse, source, SNAPSHOT_DATE)


@pytest.fixture(scope="module")
def source(odd, tmp_path_factory) -> CsvSource:
    return export_snapshot_to_csv(odd, tmp_path_factory.mktemp("extracts"))


@pytest.fixture(scope="module")
def loaded(spark, source, tmp_path_factory) -> Warehouse:
    """Return a shared warehouse loaded through the CLI. Tests must not modify it."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    assert (
        cli.main(["refresh", root, source.folder, "--as-of", str(SNAPSHOT_DATE)]) == 0
    )
    return Warehouse(spark, root)


def test_bronze_matches_extracts_and_silver_shares_one_load_timestamp(
    spark, loaded, odd
):
    load_timestamps = set()
    for table in EXTRACTS:
        assert_same_rows(spark.table(f"bronze.{table}"), odd.raw(table))
        load_timestamps |= set(
            collect_rows(spark.table(f"silver.{table}").select(LOAD_TIME))
        )
    assert len(load_timestamps) == 1 and (None,) not in load_timestamps


def test_refresh_resumes_interrupted_run_and_starts_new_run_after_completion(
    warehouse, source, loaded
):
    run_interrupted_refresh(warehouse, source)
    assert [layer.current().number for layer in warehouse.layers] == [1, 0, 0]
    assert warehouse.silver.read(PRODUCTS).isEmpty()

    resumed_run = refresh(warehouse, source, SNAPSHOT_DATE)
    audit_df = (
        warehouse.audit.read(resumed_run.run_id)
        .filter("table_name IS NULL")
        .select("attempt", "layer", "status")
    )
    expected_retry_rows = [(2, name, "loaded") for name in ("silver", "gold", "checks")]
    assert_same_rows(
        audit_df,
        [(1, "bronze", "loaded"), (1, "silver", "failed"), *expected_retry_rows],
    )
    assert Counter(collect_rows(published_tables(warehouse).select("attempt"))) == {
        (1,): 6,
        (2,): 11,
    }
    for table in GOLD_TABLES:
        assert_same_rows(warehouse.gold.read(table), loaded.gold.read(table))

    check_warehouse(warehouse, SNAPSHOT_DATE)
    assert refresh(warehouse, source.folder, SNAPSHOT_DATE).run_id != resumed_run.run_id
    summary_cols = ["layer", "table_name", "attempt", "row_count", "total_sales"]
    assert_same_rows(
        published_tables(warehouse).select(summary_cols),
        published_tables(loaded).select(summary_cols),
    )


def test_check_error_fails_run_and_only_checks_are_retried(
    warehouse, source, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        CheckError, match="product_cost"
    ):
        patch.setattr(
            rules,
            "bad_product_costs",
            lambda products: products.select("broken_on_purpose"),
        )
        refresh(warehouse, source, SNAPSHOT_DATE)
    status_counts = Counter(
        status for _, _, status in collect_rows(warehouse.checks.read(VERDICTS))
    )
    assert (status_counts["error"], status_counts.total()) == (1, 21)
    ((status, error),) = collect_rows(
        warehouse.audit.read().filter("layer = 'checks'").select("status", "error")
    )
    assert status == "failed" and "broken_on_purpose" in error

    resumed_run = refresh(warehouse, source, SNAPSHOT_DATE)
    retry_audit_df = warehouse.audit.read(resumed_run.run_id).filter("attempt = 2")
    assert collect_rows(retry_audit_df.select("layer", "status")) == [
        ("checks", "loaded")
    ]


def test_sql_year_filter_prunes_partitions(spark, loaded):
    sales_2024_df = spark.sql(
        "SELECT * FROM gold.fact_sales_by_year WHERE year = 2024"
    ).drop("year")
    assert re.search(
        r"PartitionFilters: \[[^\]]*year#\d+ = 2024", get_physical_plan(sales_2024_df)
    )
    assert_same_rows(sales_2024_df, loaded.star(years=[2024]).fact_sales)


def test_interrupted_run_is_not_resumed_after_source_files_change(
    warehouse, odd, tmp_path
):
    source = export_snapshot_to_csv(odd, tmp_path / "extracts")
    run_interrupted_refresh(warehouse, source)
    Path(source.path(LOCATIONS), "late.csv").write_text("cid,cntry\nK-99,Peru\n")
    run_interrupted_refresh(warehouse, source)
    assert warehouse.bronze.read(LOCATIONS).count() == odd.raw(LOCATIONS).count() + 1


@pytest.mark.parametrize(
    "records",
    ["AA_BB,Shelter,Tents\n", 'A"A,,,\nBB,,,"\nCC,,,\n'],
    ids=["short", "misquoted"],
)
def test_malformed_record_leaves_bronze_unchanged_and_skips_downstream_layers(
    warehouse, odd, tmp_path, records
):
    load_bronze(warehouse, lambda table: odd.raw(table).limit(1))
    source = export_snapshot_to_csv(odd, tmp_path / "extracts")
    # The records are intentionally malformed.
    Path(source.path(CATEGORIES), "broken.csv").write_text(
        f"id,cat,subcat,maintenance\n{records}"
    )
    with pytest.raises(Exception, match="MALFORMED|stray or unclosed"):
        refresh(warehouse, source, SNAPSHOT_DATE)
    assert [warehouse.bronze.read(table).count() for table in EXTRACTS] == [1] * 6
    failures_df = warehouse.audit.read().filter(F.col("error").contains("broken.csv"))
    assert_same_rows(
        failures_df.select("layer", "table_name"),
        [("bronze", CATEGORIES), ("bronze", None)],
    )
    assert warehouse.audit.read().filter("layer != 'bronze'").isEmpty()


def test_missing_extract_is_recorded_in_audit_log(warehouse, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        refresh(warehouse, str(tmp_path / "nothing"), SNAPSHOT_DATE)
    audit_df = warehouse.audit.read().filter("table_name IS NULL")
    assert collect_rows(audit_df.select("layer", "status")) == [("bronze", "failed")]


@pytest.mark.parametrize("faulty", [PRODUCTS, SALES])
def test_strict_load_fails_entire_layer_on_single_conversion_error(
    warehouse, odd, faulty
):
    valid_tables = {
        table: odd.raw(table).filter(~fails_strict_cleaning(table))
        for table in EXTRACTS
    }
    first_load_time = datetime(2026, 1, 1, tzinfo=UTC)
    load_silver(
        warehouse,
        SNAPSHOT_DATE,
        bronze=valid_tables.get,
        strict=True,
        loaded_at=first_load_time,
    )
    invalid_df = valid_tables[faulty].union(
        odd.raw(faulty).filter(fails_strict_cleaning(faulty)).limit(1)
    )
    with pytest.raises(Exception, match="Cannot convert"):
        load_silver(
            warehouse,
            SNAPSHOT_DATE,
            bronze=(valid_tables | {faulty: invalid_df}).get,
            strict=True,
        )
    for table in EXTRACTS:
        assert collect_rows(
            warehouse.silver.read(table).select(LOAD_TIME).distinct()
        ) == [(first_load_time,)]
    assert (
        warehouse.audit.read()
        .filter("table_name IS NULL AND error LIKE '%Cannot convert%'")
        .count()
        == 1
    )
