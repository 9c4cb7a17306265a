"""Test that streaming jobs match their batch results when a restart replays an already published micro-batch."""

from contextlib import contextmanager
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.definitions import SqlDefinitions
from tallyhouse.plans.deliveries import QUARANTINE
from tallyhouse.plans.silver import clean_customers
from tallyhouse.schemas import CUSTOMERS, EXTRACT_LINES, SALES
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.tables import literal_table
from tallyhouse.streaming import ingest, jobs
from tallyhouse.streaming.arrivals import read_source_stream
from tallyhouse.streaming.sinks import KeyedTable, append_batch
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
    write_source_table,
)

sql = SqlDefinitions().statement


class CrashingLayer(Layer):
    """Layer that raises after publishing the second micro-batch, before Spark commits it to the checkpoint."""

    @contextmanager
    def publishing(self, **labels):
        with super().publishing(**labels) as draft:
            yield draft
        if labels["batch"] == 1:
            raise RuntimeError("crashed on purpose")


@pytest.fixture
def stream(spark, layer, tmp_path):
    """Return a job runner that streams shuffled edge-case rows in three micro-batches, with a crash and a restart."""

    def run_job(table: str, start_query) -> Layer:
        rows = generate_edge_case_tables()[table]
        landing_dir = tmp_path / "landing"
        Random(1).shuffle(rows)
        landing_dir.mkdir()
        for batch_id in range(3):
            write_source_table(
                landing_dir / f"{batch_id}.parquet", table, rows[batch_id::3]
            )
        stream_df = read_source_stream(
            spark, str(landing_dir), table, files_per_batch=1
        )
        with pytest.raises(StreamingQueryException, match="crashed on purpose"):
            start_query(
                stream_df, layer=CrashingLayer(spark, layer.path)
            ).awaitTermination()
        start_query(stream_df, layer=layer).awaitTermination()
        assert layer.current().number == 3
        return layer

    return run_job


def test_keeps_latest_customer_record_regardless_of_arrival_order(stream, odd):
    customers_df = jobs.LATEST_CUSTOMERS.read(
        stream(CUSTOMERS, jobs.track_latest_customers)
    )
    assert_same_rows(customers_df, clean_customers(odd.raw(CUSTOMERS)))


def test_order_totals_ignore_duplicate_lines(stream, odd_dir):
    expected_sql = f"""
        SELECT sls_ord_num, count(*), min(ordered), max(shipped), sum(amount)::BIGINT
        FROM (SELECT DISTINCT * FROM ({sql("repaired_lines")})) WHERE sls_ord_num IS NOT NULL GROUP BY ALL
    """
    assert_same_rows(
        jobs.ORDER_TOTALS.read(stream(SALES, jobs.track_order_totals)),
        fetch_sql_rows(odd_dir, expected_sql),
    )


def test_each_ingested_line_is_written_to_exactly_one_table(stream, odd_dir):
    layer = stream(EXTRACT_LINES, ingest.ingest_lines)
    assert_matches_sql(layer.read(SALES), odd_dir, sql("extract_sales_rows"))
    assert_matches_sql(
        layer.read(QUARANTINE).drop("delivery_date"), odd_dir, sql("extract_rejects")
    )
    expected_sql = f"""
        SELECT file_name, count(*) - 1 - count(reason), count(reason), min(line_no) FILTER (reason IS NOT NULL)
        FROM extract_lines LEFT JOIN ({sql("extract_rejects")}) USING (file_name, line_no) GROUP BY ALL
    """
    assert_same_rows(ingest.file_summary(layer), fetch_sql_rows(odd_dir, expected_sql))


def test_keyed_table_reflects_upserts_before_and_after_compaction(spark, layer):
    table = KeyedTable("totals", key="id", compact_every=3)
    expected = {}
    for batch_id, changed_keys in enumerate(
        [[1, 2, None], [2, 3], [3, None], [1], [4, 2]]
    ):
        expected |= dict.fromkeys(changed_keys, batch_id)
        with layer.publishing(batch=batch_id) as draft:
            table.upsert(
                draft,
                literal_table(
                    spark,
                    [(key, batch_id) for key in changed_keys],
                    "id int, value int",
                ),
            )
        assert_same_rows(table.read(layer), expected.items())
        assert ("totals_changes" in layer.current().tables) == (batch_id not in (0, 3))


def test_compaction_of_appended_batches_preserves_rows(spark, layer):
    for batch_id in range(7):
        with layer.publishing(batch=batch_id) as draft:
            append_batch(draft, "lines", spark.range(batch_id), compact_every=3)
    assert_same_rows(
        layer.read("lines"),
        [(row_id,) for batch_id in range(7) for row_id in range(batch_id)],
    )
    assert len(layer.current().tables["lines"].folders()) == 3
