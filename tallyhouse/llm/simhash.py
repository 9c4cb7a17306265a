"""Group near-duplicate documents by the SimHash fingerprints of their word shingles (Charikar, STOC 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.corpus import (
    deduplicate_documents,
    document_key,
    unique_column_name,
)
from tallyhouse.llm.trie_join import find_connecting_edges
from tallyhouse.llm.workers import map_texts
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import join_salted
from tallyhouse.sources.scratch import materialize, release

# Matches Spark's xxhash64 seed, so shingle hashes can be reproduced in SQL.
_SEED = 42
_HASHES_PER_VOTE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash: the bits that are set in more than half of the text's shingle hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    hashed = map_texts(
        docs, partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    return materialize(hashed.toDF("key", "fingerprint"))


def _find_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its connected ``component`` and its ``first`` row.

    Identical fingerprints are deduplicated before the similarity join.
    """
    nulls_last_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("first"))
    )
    labels = connected_components(find_connecting_edges(distinct, max_distance)).toDF(
        "fingerprint", "component"
    )
    labelled = distinct.join(labels, "fingerprint", "left")
    components = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    release(distinct)
    return components


def _select_representatives(components: DataFrame) -> DataFrame:
    return components.groupBy("component").agg(F.min("first")["key"].alias("leader"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, bigint ``fingerprint``, and the ``component_id`` of its near-duplicate group.

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    ``component_id`` is the group's smallest id, and is null only if all its ids are null. Null, empty and blank
    texts have fingerprint zero and are linked like any other. Rows that share an id are fingerprinted independently.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    components = _find_components(fingerprints, max_distance)
    members = components.select("fingerprint", "component")
    representatives = _select_representatives(components).select(
        "component", F.col("leader.doc_id").alias("component_id")
    )
    groups = join_salted(
        members, representatives, "component", F.col("fingerprint")
    ).drop("component")
    labelled_docs = join_salted(fingerprints, groups, "fingerprint", F.col("key"))
    release(components)
    return labelled_docs.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate each group from :func:`near_duplicate_groups`, keeping exactly one row with the smallest id."""
    key_col = unique_column_name(docs, "key")
    representatives = (
        _select_representatives(
            _find_components(_compute_fingerprints(docs, shingle_words), max_distance)
        )
        .select("leader")
        .toDF(key_col)
    )
    return (
        deduplicate_documents(docs, document_key(), key_col)
        .join(representatives, key_col, "left_semi")
        .drop(key_col)
    )
