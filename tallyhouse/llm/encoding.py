"""Encode texts as packed token ids using a vocabulary file from the tokenizers library."""

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Maps an array of texts to an array of packed token ids.
Encoder = Callable[[pa.Array], pa.Array]

# Per-worker limit for the cache of words and their token ids: about two million entries.
_MAX_CACHE_BYTES = 1 << 26

# Pre-tokenizers that split on whitespace and discard it.
_WHITESPACE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

# Steps that process each whitespace-delimited word independently of its context.
_WORD_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
)


def _flatten_steps(stage: dict | None) -> Iterator[dict]:
    if stage and stage["type"] == "Sequence":
        for step in stage.get("normalizers") or stage.get("pretokenizers") or ():
            yield from _flatten_steps(step)
    elif stage:
        yield stage


def supports_per_word_encoding(definition: str) -> bool:
    """Check whether a tokenizer definition guarantees that per-word and whole-text encoding produce the same ids."""
    config = json.loads(definition)
    first_step, *other_steps = list(_flatten_steps(config["pre_tokenizer"])) or [None]
    return (
        first_step in _WHITESPACE_PRE_TOKENIZERS
        and all(
            step in _WORD_LOCAL_STEPS
            for step in (*_flatten_steps(config["normalizer"]), *other_steps)
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def id_format(definition: str, end_id: int) -> str:
    """Return the ``struct`` format code of the smallest unsigned type, 16 or 32 bits, that fits all ids."""
    return (
        "H"
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
        else "I"
    )


class _CachedWordEncoder:
    """Caches token ids per word. When full, evicts the newest entries, since frequent words tend to appear early."""

    def __init__(self, encode: Encoder, remembered_bytes: int):
        self._encode = encode
        self._limit = remembered_bytes
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        indices = pc.index_in(self._known["word"], distinct_words)
        cached_ids = self._known["ids"].filter(indices.is_valid())
        cached_indices = indices.drop_null().to_numpy()
        new_indices = np.delete(np.arange(len(distinct_words)), cached_indices)
        new_words = distinct_words.take(new_indices)
        new_ids = self._encode(new_words)

        self._known = pa.concat_tables(
            [self._known, pa.table({"word": new_words, "ids": new_ids})]
        )
        while self._known.nbytes > self._limit and len(self._known):
            self._known = self._known[: len(self._known) * 3 // 4]
        if self._known["word"].num_chunks > 100:
            self._known = self._known.combine_chunks()
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.append(cached_indices, new_indices))
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")


@lru_cache(maxsize=1)
def encoder(
    definition: str, code: str, remembered_bytes: int = _MAX_CACHE_BYTES
) -> Encoder:
    """Return an encoder that packs whole texts as little-endian ids, with no padding, truncation or special tokens.

    Uses per-word encoding, which is several times faster, whenever it cannot change the ids. Each worker reuses
    the encoder and its word cache across tasks.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(texts: pa.Array) -> pa.Array:
        encoded = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(
            [pack(f"<{len(ids)}{code}", *ids) for ids in encoded], pa.binary()
        )

    return (
        _CachedWordEncoder(encode, remembered_bytes)
        if supports_per_word_encoding(definition)
        else encode
    )
