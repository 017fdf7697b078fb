"""Tokenize whole documents using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quoteflow.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    pack,
    iter_slices,
    unpack,
)
from quoteflow.llm.tables import sanitize_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Operators return token ids as one binary value of little-endian 32-bit integers.
ID_TYPE = "<u4"

REMEMBERED_WORDS = 1_000_000

# An optional space followed by letters below U+0800: a single pre-token in any Unicode version.
_PLAIN_WORD = r"^ ?[^\PL\x{800}-\x{10FFFF}]+$"

# Bytes that a byte-level vocabulary maps to their own code points. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# The leading UTF-8 bytes of all whitespace characters.
_WHITE_SPACE_LEADS = (*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3)


def tokenizer_path(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class Vocabulary:
    """Loads a tokenizer file once and broadcasts it, so executors need no local copy.

    Special token strings in the input are treated as plain text. Every document ends in ``end_id``.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        self.size = (
            max(*Tokenizer.from_str(definition).get_vocab().values(), end_id) + 1
        )
        self.compact_type = "<u2" if self.size <= 1 << 16 else ID_TYPE
        self._end_id = end_id
        self._word_by_word = _uses_byte_level_pretokenizer(json.loads(definition))
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize ``prepare_texts`` rows, yielding ``TOKENIZED`` batches with flat ids and offsets."""
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encoder = (_CachedWordEncoder if self._word_by_word else _TextEncoder)(
            tokenizer
        )
        for batch in batches:
            for row_slice in iter_slices(batch["text"], 2 * SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                ids = np.insert(
                    ids.astype(self.compact_type), offsets[1:], self._end_id
                )
                offsets = offsets + np.arange(len(offsets))
                rows = batch[row_slice].drop_columns("text")
                rows = rows.append_column("n_tokens", pa.array(np.diff(offsets)))
                yield rows.append_column("ids", pack(ids, offsets)), ids, offsets


TOKENIZED = "doc_id BIGINT, text_key BIGINT, n_tokens BIGINT, ids BINARY"


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Select ids and sanitized text, with a ``text_key`` hash to break ties between duplicate ids."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_key"),
        sanitize_text().alias("text"),
    )


def _uses_byte_level_pretokenizer(definition: dict) -> bool:
    """Return whether standard byte-level pre-tokenization is the only step before merging."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", ()))
    )


class _TextEncoder:
    """Passes each text to the tokenizer unchanged."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )


class _CachedWordEncoder:
    """Produces the same ids as ``_TextEncoder`` several times faster by caching them per word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._is_visible = ~np.isin(np.arange(256), _WHITE_SPACE_LEADS)
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        self._spelling = np.arange(256, dtype="<u2")
        self._spelling[unprintable] = 0x100 + np.arange(len(unprintable))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack(texts)
        word_offsets = self._safe_cuts(data, text_offsets)
        cache_indices = self._look_up(pack(data, word_offsets))
        encoded = self._ids.take(cache_indices)
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return encoded.flatten().to_numpy(), offsets.astype(np.int64)

    def _safe_cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets where the tokenizer always splits, regardless of wider context."""
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[text_offsets] = True

        def find_before_non_whitespace(char: str) -> np.ndarray:
            positions = np.flatnonzero(data[:-1] == ord(char))
            return positions[
                self._is_visible[data[positions + 1]] & ~is_boundary[positions + 1]
            ]

        spaces = find_before_non_whitespace(" ")
        newlines = find_before_non_whitespace("\n")
        is_boundary[spaces] = is_boundary[newlines] = is_boundary[newlines + 1] = True
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's cache index, encoding and caching any new words."""
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        num_cached = len(self._words)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(self._words[num_cached:])]
        )
        return dict_encoded.indices[num_cached:]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. Plain words need no splitting, so they skip pre-tokenization."""
        texts = words.cast(pa.string())
        tokenize_word = self._tokenizer.model.tokenize
        data, offsets = unpack(words)
        byte_level_text = self._spelling[data].tobytes().decode("utf-16-le")
        is_plain = pc.match_substring_regex(texts, _PLAIN_WORD).to_numpy(False).tolist()
        ids, id_offsets = [], [0]
        for index, (start, end) in enumerate(pairwise(offsets.tolist())):
            if is_plain[index]:
                ids += [token.id for token in tokenize_word(byte_level_text[start:end])]
            else:
                ids += self._tokenizer.encode(
                    texts[index].as_py(), add_special_tokens=False
                ).ids
            id_offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            pa.array(id_offsets, pa.int32()), pa.array(ids, pa.uint32())
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
