"""Tests for the CLI commands that update a warehouse between refreshes."""

import shutil

import pytest

from tallyhouse import cli
from tallyhouse.plans.loads import load_silver, publish_gold
from tallyhouse.plans.snapshot import SNAPSHOT_DATE
from tallyhouse.schemas import CATEGORIES, EXTRACT_LINES, SALES, SALES_DELTA
from tallyhouse.streaming.jobs import FACT
from tests.support import assert_same_rows


def test_merge_publish_and_check_from_the_command_line(warehouse, odd, odd_dir, capsys):
    load_silver(warehouse, SNAPSHOT_DATE, bronze=odd.raw)
    warehouse_args = [warehouse.root, "--catalog-prefix", "merged_"]
    assert (
        cli.main(
            ["merge", *warehouse_args, "orders", f"{odd_dir}/{SALES_DELTA}.parquet"]
        )
        == 0
    )
    assert cli.main(["publish", *warehouse_args]) == 0
    assert not warehouse.star().fact_sales.filter("order_number = 'O152'").isEmpty()
    assert cli.main(["check", *warehouse_args]) == 1

    (gold_source_dir,) = warehouse.silver.current().tables[CATEGORIES].folders()
    for _ in range(2):
        load_silver(warehouse, SNAPSHOT_DATE, bronze=odd.raw, tables=[CATEGORIES])
    assert cli.main(["unused", *warehouse_args]) == 0
    stdout = capsys.readouterr().out
    assert f"/silver/{CATEGORIES}/" in stdout and "/gold/" not in stdout
    assert gold_source_dir not in stdout


def test_malformed_delivery_returns_nonzero_exit_code(spark, warehouse, odd_dir):
    extract_path = f"{odd_dir}/{EXTRACT_LINES}.parquet"
    assert (
        cli.main(
            ["deliver", warehouse.root, extract_path, "--catalog-prefix", "delivered_"]
        )
        == 1
    )
    assert spark.table(f"delivered_bronze.{SALES}").count() == 6


def test_streamed_facts_use_the_published_dimensions(warehouse, odd, odd_dir, tmp_path):
    load_silver(warehouse, SNAPSHOT_DATE, bronze=odd.raw)
    publish_gold(warehouse, SNAPSHOT_DATE)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shutil.copy(f"{odd_dir}/{SALES}.parquet", landing_dir)
    assert cli.main(["stream", warehouse.root, "facts", str(landing_dir)]) == 0
    assert_same_rows(
        warehouse.stream_area("facts").read(FACT), warehouse.star().fact_sales
    )


def test_file_option_rejects_unknown_table(capsys):
    with pytest.raises(SystemExit):
        cli.main(["refresh", "root", "source", "--file", "customers=a.csv"])
    assert "expected TABLE=PATH" in capsys.readouterr().err
