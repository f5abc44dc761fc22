"""Encode texts as token ids in Spark tasks, using the Hugging Face ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from halfstar.llm.arrays import lengths_to_offsets
from halfstar.llm.texts import (
    Spans,
    TextBuffer,
    split_at_word_boundaries,
    iter_text_slices,
)

END_ID = 1
# Token ids are stored and exchanged as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Bytes of text encoded per batch.
ENCODE_BYTES = 1 << 20

_DEFAULT_FILE = "word_bpe_49k.json"
_REMEMBERED_WORDS = 600_000
_N_SLOTS = 1 << 22
_LIBRARY_CALL_BYTES = 1 << 12
_SEPARATOR = "~"

# Tokenizer pipeline steps that process each word independently of its context.
_WORDWISE_NORMALIZERS = (
    *({"type": name} for name in ("Lowercase", "NFC", "NFD")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_PIECEWISE_PRE_TOKENIZERS = ("ByteLevel", "Digits", "Punctuation", "Split")
# Leading pre-tokenizers that drop whitespace. _LETTER_SPLITS also split letters from punctuation.
_LETTER_SPLITS = (
    {"type": "BertPreTokenizer"},
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_SPLITS = (*_LETTER_SPLITS, {"type": "WhitespaceSplit"})


def default_tokenizer() -> str:
    """Return the path of the default tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)


class SharedEncoder:
    """A broadcast tokenizer definition from which each Python worker lazily builds one `Encoder`."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, end_id: int = END_ID
    ) -> None:
        definition = Path(path or default_tokenizer()).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"arguments": (definition, end_id)})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(*state["arguments"])
        return state["encoder"].encode(texts)


class Encoder:
    """Encodes whole texts without special tokens, and appends ``end_id`` to each.

    A tokenizer that drops whitespace gives a word the same ids in any context. In that case, ids
    are kept in a bounded word cache and only cache misses are tokenized. The tokenizer definition
    determines how finely texts can be split. If splitting may be unsafe, texts are tokenized whole.
    """

    def __init__(self, definition: str, end_id: int = END_ID) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids_of(_SEPARATOR.encode())
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._slots = np.zeros(_N_SLOTS, np.int32)
        self._cut = _select_text_splitter(self._tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and per-text offsets. Null texts are treated as empty."""
        if self._cut is None:
            encoded = self._one_by_one(
                texts.cast(pa.binary()).fill_null(b"").to_pylist()
            )
            ids = encoded.values.to_numpy()
            offsets = encoded.offsets.to_numpy()
        else:
            ids, offsets = self._word_by_word(texts)
        ids = np.insert(ids, offsets[1:], self._end_id)
        return ids.astype(ID_TYPE, copy=False), offsets + np.arange(len(offsets))

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks, chunk_offsets = split_at_word_boundaries(texts)
        ids, lengths = [], []
        for chunk_slice in iter_text_slices(chunks, ENCODE_BYTES):
            words = self._cut(TextBuffer(chunks[chunk_slice]))
            encoded = self._recall(words)
            ids.append(encoded.values.to_numpy())
            lengths.append(np.diff(encoded.offsets.to_numpy()[words.offsets]))
        return (
            np.concatenate(ids),
            lengths_to_offsets(np.concatenate(lengths))[chunk_offsets],
        )

    def _recall(self, spans: Spans) -> pa.ListArray:
        """Look up each word's ids in the cache, encoding misses. Hash collisions count as misses."""
        if len(self._words) > _REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            n_retained = _REMEMBERED_WORDS * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        words = spans.values()
        slots = spans.hashes().view(np.int64) & (_N_SLOTS - 1)
        cache_indices = self._slots[slots]
        cached_words = self._words.take(
            pa.array(cache_indices, mask=cache_indices >= len(self._words))
        )
        misses = pc.indices_nonzero(
            pc.not_equal(cached_words, words).fill_null(True)
        ).to_numpy()

        dict_encoded = words.take(misses).dictionary_encode()
        cache_indices[misses] = self._slots[slots[misses]] = (
            len(self._words) + dict_encoded.indices.to_numpy()
        )
        new_words = dict_encoded.dictionary
        word_batches = (
            new_words[word_slice].to_pylist()
            for word_slice in iter_text_slices(new_words, _LIBRARY_CALL_BYTES)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._all_at_once, word_batches)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _all_at_once(self, words: list[bytes]) -> pa.ListArray:
        """Encode words in one call (twice as fast), or individually if the separator is ambiguous."""
        ids = np.array(
            self._ids_of(f" {_SEPARATOR} ".encode().join([*words, b""])), np.uint32
        )
        separator_positions = np.flatnonzero(np.isin(ids, self._separator))
        if len(self._separator) != 1 or len(separator_positions) != len(words):
            return self._one_by_one(words)
        offsets = np.append(0, separator_positions - np.arange(len(words)))
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_positions))

    def _one_by_one(self, chunks: list[bytes]) -> pa.ListArray:
        return pa.array([*map(self._ids_of, chunks)], self._ids.type)

    def _ids_of(self, chunk: bytes) -> list[int]:
        text = chunk.decode(errors="replace")
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _select_text_splitter(tokenizer: Tokenizer) -> Callable[[TextBuffer], Spans] | None:
    """Return the finest-grained splitter guaranteed to preserve token ids, or None if none is safe."""
    normalizers = list(_get_component_steps(tokenizer.normalizer, "normalizers"))
    first_pre_tokenizer, *other_pre_tokenizers = [
        *_get_component_steps(tokenizer.pre_tokenizer, "pretokenizers")
    ] or [None]
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    added_tokens += [
        tokenizer.normalizer.normalize_str(token)
        for token in added_tokens
        if normalizers
    ]
    if (
        first_pre_tokenizer not in _WORD_SPLITS
        or any(step not in _WORDWISE_NORMALIZERS for step in normalizers)
        or any(
            step["type"] not in _PIECEWISE_PRE_TOKENIZERS
            for step in other_pre_tokenizers
        )
        or any(re.search(r"\s", token) for token in added_tokens)
        or getattr(tokenizer.model, "dropout", None)
    ):
        return None
    can_normalize_words = (
        first_pre_tokenizer in _LETTER_SPLITS and {"type": "Lowercase"} in normalizers
    )
    if can_normalize_words and not any(
        re.search(r"^[A-Za-z]|[.,]$", token) for token in added_tokens
    ):
        return _split_normalized_words
    return TextBuffer.spans


def _get_component_steps(component: object, members: str) -> Iterator[dict]:
    """Yield the definition of each step in a normalizer or pre-tokenizer."""
    if component is not None:
        definition = json.loads(component.__getstate__())
        yield from definition.get(members, [definition])


def _split_normalized_words(texts: TextBuffer) -> Spans:
    """Split into words, lowercasing initials and detaching a trailing '.' or ',' for more cache hits."""
    data, starts, ends, _ = texts.spans()
    data = data.copy()
    is_capitalized = (data[starts] - ord("A") < 26) & (data[starts + 1] - ord("a") < 26)
    data[starts[is_capitalized]] += ord("a") - ord("A")
    last_bytes = data[ends - 1]
    has_trailing_punct = ((last_bytes == ord(".")) | (last_bytes == ord(","))) & (
        data[ends - 2] - ord("a") < 26
    )
    word_indices = np.flatnonzero(has_trailing_punct)
    split_points = ends[has_trailing_punct] - 1
    starts = np.insert(starts, word_indices + 1, split_points)
    ends = np.insert(ends, word_indices, split_points)
    return Spans(data, starts, ends, starts.searchsorted(texts.offsets))
