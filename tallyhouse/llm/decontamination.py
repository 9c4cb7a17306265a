"""Find documents that contain exact or approximate matches of a benchmark's test items.

If an item occurs with at most k edits and is split into k + 1 segments, at least one segment matches exactly. An
Aho-Corasick automaton finds all exact segment hits in a text, and only the windows around them are compared with the
item, so no match within the edit budget is missed. Hits are verified hierarchically, first on the segment and a
neighbour, then on twice as many segments and so on (Navarro and Baeza-Yates, 1999), which rejects false positives
after a few characters.

Items and texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space, before matching.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import document_key, sanitize_text, exclude_documents
from tallyhouse.llm.edit_distance import Pattern, closest_substring
from tallyhouse.llm.workers import map_texts, apply_text_udf
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ordering import with_running_total
from tallyhouse.sources.scratch import materialize

BLOCK_CHARS = 500_000

_SPACE = ord(" ")
_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, distance: int, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy matching limits. One edit is allowed per ``chars_per_edit`` characters of an item.

    Items shorter than ``min_chars``, including empty and null ones, are ignored because they would match by chance.
    """

    chars_per_edit: int = 10
    min_chars: int = 20

    def __post_init__(self):
        if self.chars_per_edit < 2 or self.min_chars < 1:
            raise ValueError(
                "chars_per_edit must be at least 2, and min_chars at least 1"
            )


@cache
def _build_normalization_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.upper().lower()[0]) if c.isalnum() else _SPACE for c in characters),
        "<u4",
    )


def _normalize_text(text: str) -> tuple[str, np.ndarray]:
    """Return the normalized text and a boolean mask of the original characters that were kept."""
    code_points = _build_normalization_table().take(
        np.frombuffer(text.encode("utf-32-le"), "<u4")
    )
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return code_points[keep_mask].tobytes().decode("utf-32-le"), keep_mask


@dataclass(eq=False)
class _Part:
    """A verification tree node spanning n adjacent segments of an item, with a budget of n - 1 edits."""

    item: str
    start: int
    end: int
    budget: int
    parent: "_Part | None"

    @cached_property
    def pattern(self) -> Pattern:
        return Pattern(self.item[self.start : self.end])

    def surroundings(self, item_start: int) -> slice:
        """Return this part's search window in a text, given the offset at which the unedited item would start."""
        return slice(
            max(0, item_start + self.start - self.budget),
            item_start + self.end + self.budget,
        )


def _split_item(
    item: str, boundaries: list[int], parent: _Part | None = None
) -> Iterator[_Part]:
    part = _Part(item, boundaries[0], boundaries[-1], len(boundaries) - 2, parent)
    if part.budget == 0:
        yield part
    else:
        yield from _split_item(item, boundaries[: len(boundaries) // 2 + 1], part)
        yield from _split_item(item, boundaries[len(boundaries) // 2 :], part)


class _Matcher:
    """Matches one block of benchmark items. The automaton is built lazily, once per worker."""

    def __init__(
        self, items: Iterable[tuple[int | None, str]], tolerance: MatchTolerance
    ):
        self._chars_per_edit = tolerance.chars_per_edit
        self._ids: dict[str, dict[int | None, None]] = {}
        for item_id, text in items:
            if len(item := _normalize_text(text)[0].rstrip()) >= tolerance.min_chars:
                self._ids.setdefault(item, {})[item_id] = None

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for item in self._ids:
            n_segments = len(item) // self._chars_per_edit + 1
            for segment in _split_item(
                item, [len(item) * i // n_segments for i in range(n_segments + 1)]
            ):
                if (word := item[segment.start : segment.end]) not in automaton:
                    automaton.add_word(word, [])
                automaton.get(word).append(segment)
        automaton.make_automaton()
        return automaton

    def _closest_places(self, text: str) -> dict[str, tuple[int, slice]]:
        best_matches: dict[str, tuple[int, slice]] = {}
        exact_matches, visited = set(), set()
        for end_index, segments in self._automaton.iter(text):
            for part in segments:
                item_start, distance = end_index + 1 - part.end, 0
                if part.item in exact_matches:
                    continue
                while (
                    part.parent
                    and distance <= part.budget
                    and (part.parent, item_start) not in visited
                ):
                    part = part.parent
                    visited.add((part, item_start))
                    distance, _ = part.pattern.closest_end(
                        text[part.surroundings(item_start)]
                    )
                if (
                    not part.parent
                    and distance < best_matches.get(part.item, (part.budget + 1,))[0]
                ):
                    best_matches[part.item] = distance, part.surroundings(item_start)
                    if distance == 0:
                        exact_matches.add(part.item)
        return best_matches

    def leaks(self, raw_text: str) -> list[tuple[int | None, int, int, int]]:
        """Return each matched item's id, minimum edit distance, and the span of a best match in the raw text."""
        if not self._ids:
            return []
        text, keep_mask = _normalize_text(raw_text)
        best_matches = self._closest_places(text)
        results = []
        raw_offsets = np.flatnonzero(keep_mask) if best_matches else None
        for item, (_, window) in best_matches.items():
            distance, start, end = closest_substring(item, text[window])
            first, last = raw_offsets[
                [window.start + start, window.start + end - 1]
            ].tolist()
            results += [
                (item_id, distance, first, last + 1) for item_id in self._ids[item]
            ]
        return results


def _find_leaks_in_text(matcher: Broadcast, text: bytes) -> list[tuple]:
    return matcher.value.leaks(text.decode())


def _iter_item_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield one or more blocks of distinct items, each within ``block_chars`` excluding its first item."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    with_sizes = items.withColumn("chars", F.length("text") + 1)
    with_totals = with_running_total(
        with_sizes, [F.col("item_id"), F.xxhash64("text")], "chars"
    )
    with_blocks = with_totals.withColumn(
        "block", F.floor((F.col("running_total") - 1) / block_chars)
    )
    for (block,) in with_blocks.select("block").distinct().collect() or [(0,)]:
        yield [
            tuple(row)
            for row in with_blocks.filter(F.col("block") == block)
            .select("item_id", "text")
            .collect()
        ]


def _materialize_leaks(docs: DataFrame, matcher: _Matcher) -> DataFrame:
    matcher_bc = docs.sparkSession.sparkContext.broadcast(matcher)
    leaks = materialize(
        map_texts(docs, partial(_find_leaks_in_text, matcher_bc), _LEAKS_SCHEMA).select(
            "key", F.inline("result")
        )
    )
    matcher_bc.destroy()
    return leaks


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row for each ``benchmark`` item (``item_id``, ``text``) found in a row of ``docs``.

    The columns are the document's ``key``, the ``item_id``, the minimum edit ``distance``, and the ``start`` and
    exclusive ``end`` of a best match in code points. Empty and null texts have no matches. Different items with the
    same text are each reported; duplicate items are reported once. Documents are never shuffled: the items are
    broadcast in blocks of ``block_chars``, with one scan per block.
    """
    return union_all(
        _materialize_leaks(docs, _Matcher(items, tolerance))
        for items in _iter_item_blocks(benchmark, block_chars)
    )


def summarize_contamination(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and the number of distinct items matched (``n_items``).

    The remaining columns describe the best match as in :func:`find_leaks`, with ties broken by smallest item id.
    They are null for clean rows.
    """
    best_match = F.min(F.struct("distance", "item_id", "start", "end")).alias("closest")
    leaks = (
        find_leaks(docs, benchmark, tolerance)
        .distinct()
        .groupBy("key")
        .agg(F.count("*").alias("count"), best_match)
    )
    return (
        docs.select(document_key())
        .join(leaks, "key", "left")
        .select(
            "key.doc_id",
            F.isnotnull("count").alias("contaminated"),
            F.coalesce("count", F.lit(0)).alias("n_items"),
            *(f"closest.{name}" for name in ("item_id", "distance", "start", "end")),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows that contain no benchmark item, unchanged. Only blocks after the first require a join."""
    spark = docs.sparkSession
    matchers = (
        _Matcher(items, tolerance)
        for items in _iter_item_blocks(benchmark, block_chars)
    )
    first_matcher_bc = spark.sparkContext.broadcast(next(matchers))
    if remaining_leaks := [_materialize_leaks(docs, matcher) for matcher in matchers]:
        docs = exclude_documents(docs, union_all(remaining_leaks))
    return docs.filter(
        F.size(
            apply_text_udf(
                spark, partial(_find_leaks_in_text, first_matcher_bc), _LEAKS_SCHEMA
            )
        )
        == 0
    )
