"""Exactly-once streaming writes to a layer.

Spark replays a micro-batch if it stopped before committing it to the checkpoint. To make writes idempotent,
each batch is published as one release labelled with its batch ID, and is not written again on replay.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import anti_join
from tallyhouse.session import session_settings
from tallyhouse.sources.layer import Draft, Layer, Release

# Late rows are never dropped, so state is unbounded and must be kept on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_COMPACT_EVERY = 50


def publish_batches(
    stream: DataFrame,
    layer: Layer,
    write_batch: Callable[[Draft, DataFrame], None],
    mode: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` per micro-batch. A layer supports one stream and stores its checkpoint.

    With a trigger ``interval`` such as '5 minutes', the query keeps running. Without one, it processes all
    available data and stops, and the next run resumes from the checkpoint.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = layer.current().labels.get("batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{layer.path} holds batch {last_batch_id}, but its checkpoint is at batch {batch_id}"
            )
        if batch_id == last_batch_id:
            # A replayed batch must still be evaluated to bring the state store up to date.
            batch_df.write.format("noop").mode("append").save()
            return
        with layer.publishing(batch=batch_id) as draft:
            write_batch(draft, batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(publish_batch)
        .trigger(**trigger)
    )
    # A query copies the session config when it starts. Settings made by the caller take precedence.
    spark = stream.sparkSession
    default_settings = {
        key: value
        for key, value in _STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, default_settings):
        return writer.start(checkpointLocation=f"{layer.path}/_checkpoint")


def append_batch(
    draft: Draft, table: str, batch_df: DataFrame, compact_every: int = _COMPACT_EVERY
) -> None:
    """Append a micro-batch, compacting every ``compact_every`` batches to limit the number of small files."""
    draft.append(table, batch_df)
    if (draft.labels["batch"] + 1) % compact_every == 0:
        draft.combine_appends(table, compact_every)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table for streaming upserts, with one current row per key.

    To avoid a full table rewrite per micro-batch, each batch appends only its changed rows to a change log.
    Readers merge the log with the base table, and every ``compact_every`` batches the two are compacted into
    a new base table.
    """

    name: str
    key: str
    compact_every: int = _COMPACT_EVERY

    @property
    def _base(self) -> str:
        return f"{self.name}_base"

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    def upsert(self, draft: Draft, batch_df: DataFrame) -> None:
        """Upsert a micro-batch, which must contain at most one row per key."""
        batch_id = draft.labels["batch"]
        if self._base not in draft.tables:
            draft.replace(self._base, batch_df)
            return
        draft.append(
            self._changes, batch_df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        )
        if batch_id % self.compact_every == 0:
            draft.replace(self._base, self._current_rows(draft))
            draft.drop(self._changes)

    def read(self, layer: Layer) -> DataFrame:
        """Return the current rows as of the last published batch."""
        return self._current_rows(layer.current())

    def _current_rows(self, release: Release) -> DataFrame:
        base = release.read(self._base)
        if self._changes not in release.tables:
            return base
        changes = release.read(self._changes)
        recency_rank = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc("_batch"))
        )
        latest_changes = (
            changes.withColumn("_age", recency_rank)
            .filter(F.col("_age") == 1)
            .select(*base.columns)
        )
        return anti_join(base, changes, [self.key]).unionByName(latest_changes)
