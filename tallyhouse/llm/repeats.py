"""Exact substring deduplication: use run-length indexes to remove passages that occur in an earlier document.

An index of the whole corpus would not fit on one machine, so the corpus is first partitioned into small, highly
repetitive groups of passages ("families"), such that identical text windows always land in the same family:

1. Documents are hash-partitioned into blocks, and each block lists its distinct anchors (see ``anchors``).
2. Each anchor that occurs more than once is assigned a "home": the section of the earliest document containing it.
3. Blocks extract the windows with those anchors. Adjacent windows usually share a home, so they are shuffled to
   it as whole passages. The remaining windows occur nowhere else.
4. Within each family, earlier documents are indexed and later ones are streamed through the index (see
   ``run_index``). A matching statistic that reaches the window length indicates a duplicate.
5. The duplicate spans are shuffled back to their blocks and removed from the texts.

Skewed families, whose anchors occur in very many documents, are salted. Windows left unmatched in their slices
go through step 4 again, grouped by window hash; a slice emits each such window for at most one document.
Hashes only determine which bytes are compared, so a collision costs time but never changes the result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.llm import anchors
from tallyhouse.llm.arrays import (
    flag_changes,
    collect_lists_by_key,
    slice_by_size,
    concat_ranges,
    splitmix64,
    find_segment_bounds,
    find_true_runs,
)
from tallyhouse.llm.corpus import sanitize_text
from tallyhouse.llm.run_index import (
    INDEXED_TERMINATOR,
    STREAMED_TERMINATOR,
    RunLengthIndex,
)
from tallyhouse.llm.workers import ship_package
from tallyhouse.session import shuffle_tasks

# Long documents are split into sections of this size, each with its own family.
_SECTION_BYTES = 1 << 14

# Families are batched into one index until their passages reach this total size.
_INDEX_BYTES = 1 << 20

# Each anchor shard is sized to hold this many blocks' worth of anchors.
_BLOCKS_PER_ANCHOR_SHARD = 4

_ANCHOR_LISTS_SCHEMA = "shard bigint, anchor array<int>, uses array<int>, doc_id array<bigint>, start array<int>, block bigint"
_HOME_LISTS_SCHEMA = "block bigint, anchor array<int>, home array<bigint>, slices array<int>, shard bigint"

# Each row is a candidate passage or, if its text is null, a confirmed duplicate span. Slices of a salted family
# are numbered from 1. They share its family id, so a window never appears in two families of the same index.
_PASSAGES_SCHEMA = "family bigint, salt int, doc_id bigint, row bigint, start int, end int, text binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _repeat_per_anchor(anchor_lists: pa.Table, column: str) -> np.ndarray:
    return np.repeat(
        anchor_lists[column].to_numpy(),
        pc.list_value_length(anchor_lists["anchor"]).to_numpy(),
    )


def _build_passage_table(
    source_rows: pa.Table,
    family: np.ndarray,
    salt: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    text: pa.Array,
) -> pa.Table:
    return pa.table(
        {
            "family": family.view(np.int64),
            "salt": salt.astype(np.int32),
            "doc_id": source_rows["doc_id"],
            "row": source_rows["row"],
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
            "text": text.cast(pa.binary()),
        }
    )


def _gather(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ranges of ``data`` with a terminator after each. Return the bytes and their source offsets."""
    sizes = end - start + 1
    source_offsets = concat_ranges(start, sizes)
    strings = data.take(source_offsets, mode="clip")
    strings[np.cumsum(sizes) - 1] = terminator
    return strings, source_offsets


def _has_duplicate_hash(
    data: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Flag windows that share a hash with another. Unflagged windows are guaranteed unique among those given."""
    hashes = anchors.substring_hashes(data, starts, window)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _find_repeats(
    data: np.ndarray,
    is_window_start: np.ndarray,
    ends: np.ndarray,
    family: np.ndarray,
    doc_id: np.ndarray,
    window: int,
) -> np.ndarray:
    """Flag the start of each window in ``data`` that also occurs in an earlier document of the same family.

    Passages must be sorted by family and document. The first iteration indexes each family's earliest document,
    which finds most duplicates. Later iterations index the earlier half of the documents with pending windows.
    After each iteration the two sides share no pending windows, so they continue as two families in the same index.
    """
    is_duplicate = np.zeros(len(data), bool)
    is_pending = is_window_start.copy()
    family, is_bisecting = family.copy(), False
    while True:
        start, stop = find_true_runs(is_pending)
        end = stop + window - 1
        passage_idx = np.searchsorted(ends, start, "right")
        is_new_family = flag_changes(family[passage_idx])
        is_new_doc = flag_changes(family[passage_idx], doc_id[passage_idx])
        family_idx = np.cumsum(is_new_family) - 1
        doc_rank = np.cumsum(is_new_doc)
        doc_counts = np.bincount(family_idx[is_new_doc])[family_idx]
        is_streamed = doc_rank - doc_rank[is_new_family][family_idx] >= (
            (doc_counts + 1) // 2 if is_bisecting else 1
        )
        if not is_streamed.any():
            return is_duplicate
        is_indexed = ~is_streamed & (doc_counts > 1)
        indexed, _ = _gather(
            data, start[is_indexed], end[is_indexed], INDEXED_TERMINATOR
        )
        stream, source_offsets = _gather(
            data, start[is_streamed], end[is_streamed], STREAMED_TERMINATOR
        )
        match_offsets = source_offsets[
            RunLengthIndex(indexed, window).matching_statistics(stream) >= window
        ]
        is_duplicate[match_offsets], is_pending[match_offsets] = True, False

        # Prune single-document families and windows with a unique hash, since neither can match again.
        is_singleton = ~is_streamed & (doc_counts <= 2 if is_bisecting else True)
        is_pending[concat_ranges(start[is_singleton], (stop - start)[is_singleton])] = (
            False
        )
        pending_offsets = np.flatnonzero(is_pending)
        is_pending[pending_offsets] = _has_duplicate_hash(data, pending_offsets, window)
        family[passage_idx], is_bisecting = 2 * family_idx + is_streamed, True


@dataclass(frozen=True)
class _DeduplicationSteps:
    """Executor-side steps. Documents and families are partitioned into ``parts``, anchors into ``anchor_shards``."""

    window: int
    parts: int
    anchor_shards: int
    slice_size: int

    def _numbered(self, block: pa.Table) -> pa.Table:
        """Sort a block deterministically and add a globally unique ``row`` id that encodes the block id."""
        block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return block.append_column(
            "row", [np.arange(len(block)) * self.parts + block["block"].to_numpy()]
        )

    def _sections(
        self, block: pa.Table
    ) -> tuple[pa.Table, list[bytes], anchors.AnchorRuns]:
        """Split a block into sections in document order, and return their source locations, bytes and anchor runs."""
        block = self._numbered(block).drop_null()
        row_indices, starts, texts = [], [], []
        for row_idx, text in enumerate(block["text"].to_pylist()):
            for start in range(0, len(text) - self.window + 1, _SECTION_BYTES):
                row_indices.append(row_idx)
                starts.append(start)
                texts.append(text[start : start + _SECTION_BYTES + self.window - 1])
        source_rows = block.select(["doc_id", "row"]).take(
            pa.array(row_indices, pa.int64())
        )
        runs = anchors.find_anchor_runs(texts, self.window)
        # An anchor id is its shard id plus 32 more bits, which is enough to distinguish anchors within a shard.
        anchor_ids = (runs.anchor % np.uint64(self.anchor_shards << 32)).view(np.int64)
        return (
            source_rows.append_column("start", pa.array(starts, pa.int32())),
            texts,
            runs._replace(anchor=anchor_ids),
        )

    def list_anchors(self, block: pa.Table) -> pa.Table:
        """List the block's distinct anchors by shard, with each anchor's use count and earliest section."""
        sections, _, runs = self._sections(block)
        order = np.argsort(runs.anchor)
        group_starts, group_ends = find_segment_bounds(flag_changes(runs.anchor[order]))
        first_run = np.minimum.reduceat(order, group_starts)
        last_run = np.maximum.reduceat(order, group_starts)
        use_counts = np.where(
            runs.text[first_run] == runs.text[last_run], 1, group_ends - group_starts
        ).astype(np.int32)

        # Keep text order within each shard's list so equal ids stay adjacent and compress well.
        order = np.argsort(runs.anchor[first_run] >> 32 << 32 | first_run)
        anchor = runs.anchor[first_run[order]]
        section = runs.text[first_run[order]]
        section_cols = {
            name: sections[name].to_numpy()[section] for name in ("doc_id", "start")
        }
        anchor_lists = collect_lists_by_key(
            "shard",
            anchor >> 32,
            anchor=anchor.astype(np.int32),
            uses=use_counts[order],
            **section_cols
        )
        return anchor_lists.append_column(
            "block", pa.repeat(block["block"][0], len(anchor_lists))
        )

    def choose_homes(self, shard: pa.Table) -> pa.Table:
        """List each block's repeated anchors, with their home section and the number of slices to salt them across."""
        anchor = _flatten_lists(shard["anchor"])
        use_counts = _flatten_lists(shard["uses"])
        order = np.argsort(anchor)
        group_starts, group_ends = find_segment_bounds(flag_changes(anchor[order]))
        total_uses = np.repeat(
            np.add.reduceat(use_counts[order], group_starts, dtype=np.int64),
            group_ends - group_starts,
        )
        shared_idx = order[total_uses > 1]
        total_uses = total_uses[total_uses > 1]

        anchor = anchor[shared_idx]
        doc_id = _flatten_lists(shard["doc_id"])[shared_idx]
        start = _flatten_lists(shard["start"])[shared_idx]
        group_starts, group_ends = find_segment_bounds(flag_changes(anchor))
        earliest_idx = np.repeat(
            np.lexsort((start, doc_id, anchor))[group_starts], group_ends - group_starts
        )
        home = doc_id[earliest_idx] ^ start[earliest_idx].astype(np.int64) << 32
        # Round up to a power of two so adjacent anchors usually get the same slice count and their passage is not split.
        num_slices = np.clip(
            2 ** np.ceil(np.log2(total_uses / self.slice_size)), 1, self.parts
        ).astype(np.int32)

        block_ids = _repeat_per_anchor(shard, "block")[shared_idx]
        order = np.argsort(shared_idx)
        home_lists = collect_lists_by_key(
            "block",
            block_ids[order],
            anchor=anchor[order],
            home=home[order],
            slices=num_slices[order],
        )
        return home_lists.append_column(
            "shard", pa.repeat(shard["shard"][0], len(home_lists))
        )

    def cut_passages(self, block: pa.Table, home_lists: pa.Table) -> pa.Table:
        """Extract the block's maximal passages whose windows all belong to the same family."""
        sections, texts, runs = self._sections(block)
        shared_anchors = _repeat_per_anchor(home_lists, "shard") << 32 | _flatten_lists(
            home_lists["anchor"]
        ).view(np.uint32)
        home_idx = (
            pc.index_in(runs.anchor, pa.array(shared_anchors)).fill_null(-1).to_numpy()
        )
        section, start, stop, home_idx = (
            column[home_idx >= 0]
            for column in (runs.text, runs.start, runs.stop, home_idx)
        )

        offsets = sections["start"].to_numpy()
        num_slices = _flatten_lists(home_lists["slices"])[home_idx].astype(np.uint64)
        salt = splitmix64(sections["row"].to_numpy() + offsets)[
            section
        ] % num_slices + (num_slices > 1)
        family = _flatten_lists(home_lists["home"])[home_idx] ^ splitmix64(
            num_slices
        ).view(np.int64)

        group_starts, group_ends = find_segment_bounds(
            flag_changes(section, family) | (start != np.roll(stop, 1))
        )
        section = section[group_starts]
        start = start[group_starts]
        end = stop[group_ends - 1] + self.window - 1
        bounds = zip(section.tolist(), start.tolist(), end.tolist(), strict=True)
        text = pa.array(
            [texts[section_idx][lo:hi] for section_idx, lo, hi in bounds], pa.binary()
        )
        start = offsets[section] + start
        end = offsets[section] + end
        return _build_passage_table(
            sections.take(section),
            family[group_starts],
            salt[group_starts],
            start,
            end,
            text,
        )

    def mark_repeats(self, shard: pa.Table) -> pa.Table:
        """Return the shard's duplicate spans, plus one row per unmatched window in salted families."""
        is_duplicate_span = pc.is_null(shard["text"])
        shard = shard.drop_columns("shard")
        passages = shard.filter(pc.invert(is_duplicate_span)).sort_by(
            [("family", "ascending"), ("doc_id", "ascending")]
        )
        family_starts, family_ends = find_segment_bounds(
            flag_changes(passages["family"].to_numpy())
        )
        family_bytes = np.add.reduceat(
            pc.binary_length(passages["text"]).to_numpy(), family_starts, dtype=np.int64
        )
        results = [shard.filter(is_duplicate_span)]
        for batch in slice_by_size(family_bytes, _INDEX_BYTES):
            results += self._judge(
                passages[family_starts[batch][0] : family_ends[batch][-1]]
            )
        return pa.concat_tables(results, promote_options="permissive")

    def _judge(self, passages: pa.Table) -> tuple[pa.Table, pa.Table]:
        window = self.window
        sizes = pc.binary_length(passages["text"]).to_numpy()
        data = np.frombuffer(b"".join(passages["text"].to_pylist()), np.uint8)
        ends = np.cumsum(sizes)
        is_window_start = np.ones(len(data), bool)
        is_window_start[ends[:, None] - np.arange(1, window)] = False
        families = passages["family"].to_numpy()
        doc_ids = passages["doc_id"].to_numpy()
        is_duplicate = _find_repeats(
            data, is_window_start, ends, families, doc_ids, window
        )

        def build_rows(
            start: np.ndarray,
            end: np.ndarray,
            text: pa.Array,
            family: np.ndarray | None = None,
        ) -> pa.Table:
            passage_idx = np.searchsorted(ends, start, "right")
            source_rows = passages.select(["doc_id", "row", "end"]).take(passage_idx)
            shift = source_rows["end"].to_numpy() - ends[passage_idx]
            family = source_rows["row"].to_numpy() if family is None else family
            return _build_passage_table(
                source_rows,
                family,
                np.zeros(len(start)),
                start + shift,
                end + shift,
                text,
            )

        start, stop = find_true_runs(is_duplicate)
        duplicate_spans = build_rows(start, stop + window - 1, pa.nulls(len(start)))
        start = np.flatnonzero(
            is_window_start
            & ~is_duplicate
            & np.repeat(passages["salt"].to_numpy() > 0, sizes)
        )
        buffers = [
            None,
            pa.py_buffer(sliding_window_view(data, window)[start].tobytes()),
        ]
        text = pa.Array.from_buffers(pa.binary(window), len(start), buffers)
        hashes = anchors.substring_hashes(data, start, window) % np.uint64(
            self.parts << 24
        )
        return duplicate_spans, build_rows(start, start + window, text, hashes)

    def cut_documents(self, block: pa.Table, duplicate_spans: pa.Table) -> pa.Table:
        """Merge each row's overlapping or adjacent duplicate spans and remove them from its text."""
        spans_by_row: dict[int, list[tuple[int, int]]] = {}
        columns = (
            duplicate_spans.sort_by("start").select(["row", "start", "end"]).columns
        )
        for row_id, start, end in zip(
            *(column.to_numpy().tolist() for column in columns), strict=True
        ):
            spans = spans_by_row.setdefault(row_id, [])
            if spans and start <= spans[-1][1]:
                spans[-1] = spans[-1][0], max(spans[-1][1], end)
            else:
                spans.append((start, end))

        block = self._numbered(block)
        all_spans = []
        deduplicated_texts = []
        for row_id, text in zip(
            block["row"].to_pylist(), block["text"].to_pylist(), strict=True
        ):
            spans = spans_by_row.get(row_id, [])
            retained_ranges = zip(
                [0, *(end for _, end in spans)],
                [*(start for start, _ in spans), None],
                strict=True,
            )
            all_spans.append(spans)
            deduplicated_texts.append(
                b"".join(text[start:end] for start, end in retained_ranges)
            )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                "spans": pa.array(all_spans, _SPANS_TYPE),
                "kept": pa.array(deduplicated_texts, pa.binary()),
            }
        )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 1 << 23,
    slice_size: int = 256,
) -> DataFrame:
    """Remove each byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, ``n_bytes``, the removed ``spans`` (maximal byte ranges, end exclusive) and the
    ``kept`` bytes. ``kept`` is binary because a span boundary may split a multi-byte character. Substrings are
    matched against the original input, not the deduplicated text, and never cross document boundaries.

    Texts shorter than ``min_bytes``, including empty and null ones, are left intact. Duplicates within a document
    or between rows with the same id are ignored. Rows with a null id are left intact and excluded from matching.

    The other parameters only affect performance: a task holds about ``block_bytes`` of text at a time, and anchors
    with more than ``slice_size`` uses are salted. The texts are shuffled once, and that shuffle is read three times.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    spark = docs.sparkSession
    ship_package(spark)
    (total_bytes,) = docs.agg(F.sum(F.octet_length("text"))).first()
    num_partitions = max(shuffle_tasks(spark), (total_bytes or 0) // block_bytes + 1)
    steps = _DeduplicationSteps(
        min_bytes,
        num_partitions,
        max(shuffle_tasks(spark), num_partitions // _BLOCKS_PER_ANCHOR_SHARD),
        slice_size,
    )

    def group_by_hash(df: DataFrame, partition_col: str, *key_cols: str) -> GroupedData:
        return df.withColumn(
            partition_col, F.pmod(F.xxhash64(*key_cols), F.lit(num_partitions))
        ).groupBy(partition_col)

    def mark_duplicates(passages: DataFrame) -> DataFrame:
        shards = group_by_hash(passages, "shard", "family", "salt")
        return shards.applyInArrow(
            lambda shard: steps.mark_repeats(shard), _PASSAGES_SCHEMA
        )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().cast("binary").alias("text")
    )
    blocks = group_by_hash(texts, "block", "doc_id", "text")
    anchor_lists = blocks.applyInArrow(
        lambda block: steps.list_anchors(block), _ANCHOR_LISTS_SCHEMA
    )
    home_lists = anchor_lists.groupBy("shard").applyInArrow(
        lambda shard: steps.choose_homes(shard), _HOME_LISTS_SCHEMA
    )
    passages = blocks.cogroup(home_lists.groupBy("block")).applyInArrow(
        lambda block, block_homes: steps.cut_passages(block, block_homes),
        _PASSAGES_SCHEMA,
    )
    duplicate_spans = mark_duplicates(mark_duplicates(passages)).select(
        "row", "start", "end", (F.col("row") % num_partitions).alias("block")
    )
    return blocks.cogroup(duplicate_spans.groupBy("block")).applyInArrow(
        lambda block, block_spans: steps.cut_documents(block, block_spans),
        _RESULT_SCHEMA,
    )
