"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.session import is_local
from tallyhouse.sources.files import TemporaryFolder

_TABLES: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = WeakKeyDictionary()
_SCOPE: ContextVar[set[DataFrame]] = ContextVar("scratch_scope")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if is_local(spark.sparkContext.master):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


@cache
def _get_app_scratch_folder(spark: SparkSession, shared_folder: str) -> TemporaryFolder:
    return TemporaryFolder(spark, shared_folder, "tallyhouse")


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path below ``spark.checkpoint.dir``. What is written there lasts as long as the application."""
    return _get_app_scratch_folder(spark, _get_checkpoint_dir(spark)).new_path(label)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back, truncating its lineage.

    Unlike a checkpoint, a Parquet table supports column pruning and gives Spark accurate size statistics,
    so it can choose between a broadcast and a shuffle join before shuffling the other side.
    """
    spark = df.sparkSession
    folder = _get_app_scratch_folder(spark, _get_checkpoint_dir(spark))
    path = folder.new_path("table")
    df.write.partitionBy(*partition_by).parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _TABLES[table] = folder, path
    _SCOPE.get(set()).add(table)
    return table


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def release(*tables: DataFrame) -> None:
    """Free tables returned by :func:`materialize`. Call this only when no pending computation reads them."""
    for table in tables:
        folder, path = _TABLES.pop(table)
        folder.free(path)


@contextmanager
def scratch_scope() -> Iterator[set[DataFrame]]:
    """On exit, release the tables this thread materialized in the block, except those removed from the yielded set.

    Wrap both building and writing a result in it, so that a long-running application does not leak temporary data.
    """
    tables: set[DataFrame] = set()
    token = _SCOPE.set(tables)
    try:
        yield tables
    finally:
        _SCOPE.reset(token)
        release(*(table for table in tables if table in _TABLES))
