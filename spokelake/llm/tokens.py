"""Encode batches of text as token ids using a ``tokenizers`` definition file."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spokelake.llm.batches import as_strings, split_words

ID_TYPE = np.dtype("<u4")
# Enough to cache about 700,000 words and their token ids.
_MEMORY_BYTES, _MOST_CHUNKS = 24 << 20, 64
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})

# Latin and Cyrillic letters that lowercase to a single character, and common trailing punctuation.
_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-įĲ-žА-я", ".,;:!?)#$%&*"
_PLAIN_WORD = f"[{_LETTERS}]+[{_MARKS}]*"
_ALPHABET = re.sub(f"[^{_LETTERS}]", "", "".join(map(chr, range(0x500))))
_SPACING_PROBE = " One of the\ttwo ,  it 's 3 4\n\nnew\x0bYork\x0c\r\nend "
_PLAIN_PROBES = [
    *(f"{letter}ab{letter}" for letter in _ALPHABET),
    *(f"The{mark}{_MARKS}" for mark in _MARKS),
]


class Tokens(NamedTuple):
    """Token ids for a batch of texts. The ids of text ``i`` are ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [array("I", encoding.ids).tobytes() for encoding in encodings]


class _WordCache:
    """Arrow-backed cache of packed token ids by word. Python objects would use over four times as much memory."""

    def __init__(self) -> None:
        self._known = _WORD_CACHE_SCHEMA.empty_table()

    def look_up(
        self, words: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        words = words.cast(pa.string()).dictionary_encode()
        # Look up cached words in the requested words so that the hash table is built on the smaller side.
        match_indices = pc.index_in(self._known["word"], words.dictionary)
        cached_ids = self._known["ids"].filter(match_indices.is_valid())
        row_indices = np.full(len(words.dictionary), -1, np.int32)
        row_indices[match_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        uncached_words = words.dictionary.filter(row_indices < 0)
        row_indices[row_indices < 0] = len(cached_ids) + np.arange(len(uncached_words))
        encoded = pa.array(encode(as_strings(uncached_words)), pa.binary())
        if len(uncached_words):
            self._remember(
                pa.table([uncached_words, encoded], schema=_WORD_CACHE_SCHEMA)
            )
        return (
            pa.concat_arrays([*cached_ids.chunks, encoded])
            .take(row_indices)
            .take(words.indices)
        )

    def _remember(self, entries: pa.Table) -> None:
        self._known = pa.concat_tables([self._known, entries])
        if self._known.nbytes > _MEMORY_BYTES:
            self._known = _WORD_CACHE_SCHEMA.empty_table()
        elif self._known["word"].num_chunks > _MOST_CHUNKS:
            self._known = self._known.combine_chunks()


class _CachedWordEncoder:
    """Encode words as packed token ids, keeping the results in bounded caches.

    Preprocessing dominates tokenization time. If ``char_map`` gives the preprocessed form of each letter, plain words
    that differ only in case or trailing punctuation share a stem, which is passed directly to the model.
    """

    def __init__(
        self, tokenizer: Tokenizer, char_map: dict[int, str] | None = None
    ) -> None:
        self._tokenizer = tokenizer
        self._spelling = char_map
        self._stems = _WordCache()
        self._others = _WordCache()

    def ids_of(self, words: pa.Array) -> pa.Array:
        if not self._spelling:
            return self._others.look_up(words, self._encode_words)
        is_plain = pc.match_substring_regex(words, f"^{_PLAIN_WORD}$")
        stems = pc.if_else(is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _MARKS)), "")
        remainders = pc.if_else(is_plain, pc.utf8_ltrim(words, _ALPHABET), words)
        return pc.binary_join_element_wise(
            self._stems.look_up(stems, self._split_stems),
            self._others.look_up(remainders, self._encode_words),
            b"",
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return _encode(self._tokenizer, words)

    def _split_stems(self, stems: list[str]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        get_id = attrgetter("id")
        translated = (
            stem if stem.isascii() else stem.translate(self._spelling) for stem in stems
        )
        return [
            array("I", map(get_id, tokenize(stem))).tobytes() for stem in translated
        ]


def _select_word_encoder(tokenizer: Tokenizer) -> _CachedWordEncoder | None:
    """Return the fastest encoder that matches ``tokenizer`` on the probes, or None if whitespace affects its output."""
    if _encode(tokenizer, [_SPACING_PROBE]) != [
        b"".join(_encode(tokenizer, _SPACING_PROBE.split()))
    ]:
        return None
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer and not any(
        re.fullmatch(_PLAIN_WORD, f"a{token}") for token in added_tokens
    ):
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        encoder = _CachedWordEncoder(
            tokenizer,
            {ord(char): "".join(dict(pre_tokenize(char))) for char in _ALPHABET},
        )
        if encoder.ids_of(pa.array(_PLAIN_PROBES)).to_pylist() == _encode(
            tokenizer, _PLAIN_PROBES
        ):
            return encoder
    return _CachedWordEncoder(tokenizer)


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that discards whitespace handles words independently, so each distinct word is encoded once and kept
    in a bounded cache, which is many times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = _select_word_encoder(self._tokenizer)
        self.by_word = self._words is not None

    def __call__(self, texts: pa.Array, end_id: int) -> Tokens:
        """Encode each text and append ``end_id``. Nulls are treated as empty strings."""
        if self.by_word:
            vocabulary, codes, offsets = split_words(texts)
            packed_ids = self._words.ids_of(vocabulary)
        else:
            packed_ids = pa.array(
                _encode(self._tokenizer, as_strings(texts.fill_null(""))), pa.binary()
            )
            codes = np.arange(len(texts))
            offsets = np.arange(len(texts) + 1)
        lookup = pa.concat_arrays(
            [packed_ids, pa.array([array("I", [end_id]).tobytes()])]
        )
        _, byte_offsets, data = lookup.take(
            np.insert(codes, offsets[1:], len(packed_ids))
        ).buffers()
        token_offsets = (
            np.frombuffer(byte_offsets, np.int32)[offsets + np.arange(len(offsets))]
            // ID_TYPE.itemsize
        )
        return Tokens(
            np.frombuffer(data, np.uint32, token_offsets[-1]).astype(
                ID_TYPE, copy=False
            ),
            token_offsets,
        )


@lru_cache(maxsize=1)
def _worker_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism because Spark allocates one core per task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)


def task_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[pa.Array], Tokens]:
    """Return an encoding function for Spark tasks. The tokenizer file is broadcast, so executors need no local copy."""
    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))
    return lambda texts: _worker_encoder(definition.value)(texts, end_id)
