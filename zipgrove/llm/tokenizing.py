"""Compute token ids and counts using a public tokenizer file."""

from __future__ import annotations

import hashlib
import os
import string
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zipgrove.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    to_byte_buffer,
    slice_text_batches,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

# Target size of each text batch passed to the encoder.
ENCODE_BATCH_BYTES = 2 << 20

_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 2000

# Text is split before whitespace that follows a visible character, and before any of these
# punctuation marks that follows an ASCII letter.
_PUNCTUATION = '!"#$%&)*,.:;?'
_IS_SPACE, _IS_MARK, _IS_LETTER = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (string.whitespace, _PUNCTUATION, string.ascii_letters)
)
_PROBE_TEXT = " ".join(
    f"It's a{end}Cafe{end}{end} é 9 x{end}\n"
    for end in string.whitespace + _PUNCTUATION
)


@dataclass(frozen=True)
class SerializedTokenizer:
    """A tokenizer definition broadcast to executors, versioned by file name and content hash."""

    version: str
    shared: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, file: str = WORD_BPE, folder: str | None = None
    ) -> SerializedTokenizer:
        """Load a `tokenizers` file. `folder` defaults to the TOKENIZER_DIR environment variable."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file)
        content = path.read_bytes()
        version = f"{path.stem}@{hashlib.sha256(content).hexdigest()[:8]}"
        return cls(
            version, spark.sparkContext.broadcast({"definition": content.decode()})
        )

    def encoder(self) -> CachingEncoder:
        """Return this process's encoder, stored on the broadcast so later tasks reuse its cache."""
        state = self.shared.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(state["definition"])
        return state["encoder"]

    def count(self, text: Column | str) -> Column:
        """Count the tokens in the full text, without adding special tokens. Null counts as 0."""

        @F.arrow_udf("bigint")
        def count_tokens(texts: pa.Array) -> pa.Array:
            batches = slice_text_batches(
                [pa.record_batch({"text": texts})], ENCODE_BATCH_BYTES
            )
            counts = [self.encoder().count(batch["text"]) for batch in batches]
            return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))

        return count_tokens(text)


class CachingEncoder:
    """An encoder that caches token ids per distinct word and matches the tokenizer's own output.

    Per-word caching is only valid for tokenizers that pre-tokenize into words before merging.
    Other tokenizers are detected with a probe text and fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " a ".join([_PROBE_TEXT, *added_tokens])
        self._by_word = True
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self._by_word = self.encode(pa.array([probe]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        ids, codes, word_offsets = self._words(texts)
        ordered_ids = ids.take(codes)
        return (
            ordered_ids.values.to_numpy(),
            ordered_ids.offsets.to_numpy()[word_offsets],
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        ids, codes, word_offsets = self._words(texts)
        return np.diff(
            counts_to_offsets(ids.value_lengths().to_numpy()[codes])[word_offsets]
        )

    def _words(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return token ids per distinct word, dictionary codes per word and word offsets per text."""
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[_find_word_boundaries(data)] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        return (
            self._ids(words.dictionary),
            words.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )

    def _ids(self, words: pa.Array) -> pa.ListArray:
        """Look up token ids for distinct words, encoding misses and caching them if space allows."""
        word_indices = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_indices >= 0)
        is_new = np.ones(len(words), bool)
        is_new[word_indices[cache_hits]] = False
        new_words = words.filter(is_new)
        new_ids = [
            self._ask(new_words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        positions = np.empty(len(words), np.int64)
        positions[
            np.concatenate([word_indices[cache_hits], np.flatnonzero(is_new)])
        ] = np.arange(len(words))
        ids = pa.concat_arrays([self._known_ids.take(cache_hits), *new_ids]).take(
            positions
        )
        if self._known.nbytes + self._known_ids.nbytes < _MAX_CACHE_BYTES:
            self._known = pa.concat_arrays([self._known, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return ids

    def _ask(self, words: pa.Array) -> pa.ListArray:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which UTF-8 text can be split into words.

    Two-byte characters from U+00C0 upward are never whitespace, so they count as visible.
    """
    candidates = np.flatnonzero(data[2:] < ord("A")) + 2
    current_byte = data[candidates]
    prev_byte = data[candidates - 1]
    lead_byte = data[candidates - 2]
    follows_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    return candidates[
        _IS_SPACE[current_byte] & follows_visible
        | _IS_MARK[current_byte] & _IS_LETTER[prev_byte]
    ]
