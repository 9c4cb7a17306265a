"""Test that layers publish releases atomically and that scratch tables are written to the shared directory."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallyhouse.concurrency import map_concurrently
from tallyhouse.sources.files import Folder
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.scratch import materialize, release, scratch_path, scratch_scope
from tests.support import assert_same_rows

PARITY_EXPR = "id % 2 AS parity"


def ids(*values: int) -> list[tuple]:
    return [(value,) for value in values]


def test_failed_publish_leaves_all_tables_unchanged(spark, layer):
    with layer.publishing(load="first") as draft:
        draft.replace("a", spark.range(2))
        draft.replace("b", spark.range(1))
    with pytest.raises(Exception, match="broken on purpose"), layer.publishing(
        load="second"
    ) as draft:
        draft.replace("a", spark.range(5, 6))
        assert_same_rows(draft.read("a"), ids(5))
        assert_same_rows(layer.read("a"), ids(0, 1))
        draft.replace(
            "b", spark.range(1).filter(F.raise_error("broken on purpose").isNull())
        )
    assert_same_rows(layer.read("a"), ids(0, 1))
    assert_same_rows(layer.read("b"), ids(0))
    assert layer.current().labels == {"load": "first"}


def test_readers_have_snapshot_isolation(spark, layer):
    with layer.publishing() as draft:
        draft.replace("a", spark.range(2))
    snapshot_df = layer.read("a")
    with layer.publishing() as draft:
        draft.replace("a", spark.range(7, 8), F.expr(PARITY_EXPR))
    assert_same_rows(snapshot_df, ids(0, 1))
    assert_same_rows(layer.read("a"), ids(7))
    assert [Path(folder).name for folder in layer.unused_folders()] == [
        Path(snapshot_df.inputFiles()[0]).parent.name
    ]


def test_conflicting_concurrent_commit_is_rejected(spark, layer):
    with pytest.raises(FileExistsError), layer.publishing() as stale_draft:
        stale_draft.replace("a", spark.range(1))
        with layer.publishing() as concurrent_draft:
            concurrent_draft.replace("a", spark.range(8, 9))
    assert_same_rows(layer.read("a"), ids(8))


def test_partitions_are_read_and_replaced_independently(spark, layer):
    with layer.publishing() as draft:
        draft.replace("a", spark.range(4), F.expr(PARITY_EXPR))
    even_files = layer.current().read("a", [0]).inputFiles()
    with layer.publishing() as draft:
        draft.drop_partitions("a", [1, 99])
        draft.append("a", spark.range(10, 12), F.expr(PARITY_EXPR))
    assert_same_rows(layer.read("a"), ids(0, 2, 10, 11))
    assert_same_rows(layer.current().read("a", [1]), ids(11))
    assert set(even_files) < set(layer.read("a").inputFiles())
    assert [Path(folder).name for folder in layer.unused_folders()] == ["parity=1"]


def test_declared_tables_start_empty_and_enforce_schema(spark, tmp_path):
    layer = Layer(spark, str(tmp_path), declared={"a": spark.range(0).schema})
    assert_same_rows(layer.read("a"), [])
    with pytest.raises(LookupError):
        layer.read("b")
    with pytest.raises(ValueError, match="columns"), layer.publishing() as draft:
        draft.replace("a", spark.range(1).selectExpr("string(id) AS id"))


def test_catalog_views_are_updated_on_every_release(spark, tmp_path):
    layer = Layer(spark, str(tmp_path / "with space"), database="storage_test")
    reader_session = spark.newSession()
    with layer.publishing() as draft:
        draft.replace("a", spark.range(0), F.expr(PARITY_EXPR))
        draft.replace("b", spark.range(1))
    assert_same_rows(reader_session.sql("SELECT id FROM storage_test.a"), [])
    with layer.publishing() as draft:
        draft.append("a", spark.range(2), F.expr(PARITY_EXPR))
        draft.drop_partitions("a", [1])
        draft.append("a", spark.range(2), F.expr(PARITY_EXPR))
        draft.drop("b")
    assert_same_rows(reader_session.sql("SELECT * FROM storage_test.a"), ids(0, 0, 1))
    assert not reader_session.catalog.tableExists("storage_test.b")


def test_stale_views_are_repaired_on_restart_after_crash(spark, tmp_path, monkeypatch):
    layer = Layer(spark, str(tmp_path), database="crash_test")
    with layer.publishing() as draft:
        draft.replace("a", spark.range(1))
    monkeypatch.setattr(layer, "_point_views", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError), layer.publishing() as draft:
        draft.replace("a", spark.range(5, 6))
    assert_same_rows(spark.table("crash_test.a"), ids(0))
    Layer(spark, str(tmp_path), database="crash_test").register_views()
    assert_same_rows(spark.table("crash_test.a"), ids(5))


def test_latest_release_is_found_with_few_existence_checks(spark, layer, monkeypatch):
    for _ in range(100):
        with layer.publishing():
            pass
    reader = Layer(spark, layer.path)
    exists_spy = Mock(wraps=reader.folder.has)
    monkeypatch.setattr(reader.folder, "has", exists_spy)
    assert reader.current().number == 100 and exists_spy.call_count < 25


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope() as scope:
        deleted_df = materialize(spark.range(2))
        retained_df = materialize(spark.range(3))
        scope.remove(retained_df)
    assert not Folder(spark, deleted_df.inputFiles()[0]).has("")
    assert (unscoped_df.count(), retained_df.count()) == (1, 3)
    with pytest.raises(KeyError):
        release(spark.read.parquet(*unscoped_df.inputFiles()))


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or ""
    first_path = scratch_path(spark, "a")
    second_path = scratch_path(spark, "a")
    assert first_path != second_path
    assert f"{shared_dir}/tallyhouse-" in first_path


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(fake_spark, "a")


def test_concurrent_actions_stop_at_first_error(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    calls = []

    def invert(number: int) -> float:
        calls.append(number)
        return 1 / number

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, invert, [1, 0, 2], limit=1)
    assert calls == [1, 0]
