"""Text tokenization using a vocabulary file from the ``tokenizers`` library.

A byte-level BPE tokenizer never merges across the start of a word, so a text's token ids are the
concatenation of its words' ids. Most words repeat, so each worker caches their ids. The output is
identical to the library's and is produced several times faster.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playgauge.llm.tasks import (
    to_binary_array,
    sizes_to_offsets,
    ship_package,
    batch_by_bytes,
    utf8_view,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_SLICE_BYTES = 2 << 20
_TOKENIZER_BATCH_BYTES = 64 << 10
_WORDS_PER_CHAIN = 64
_REMEMBERED_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 32
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER_MASK = _build_byte_mask(string.ascii_letters.encode())
_PUNCTUATION_MASK = _build_byte_mask(string.punctuation.encode())
_SEPARATOR_MASK = _build_byte_mask(b" \n")
# UTF-8 lead bytes of every character that any Unicode version classifies as whitespace.
_POSSIBLE_WHITESPACE_MASK = _build_byte_mask(
    b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
)


def broadcast_vocabulary(
    spark: SparkSession, path: str | None = None
) -> Broadcast[str]:
    """Broadcast a vocabulary file to the executors, defaulting to the one in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a vocabulary file, or set TOKENIZER_DIR")
    ship_package(spark)
    vocabulary_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return spark.sparkContext.broadcast(vocabulary_file.read_text(encoding="utf-8"))


class Encoder:
    """A tokenizer with a bounded LRU word cache and with truncation and padding disabled."""

    def __init__(self, vocabulary: str) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._by_word = _is_plain_byte_level_bpe(config)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._memory = pa.RecordBatch.from_pylist([], _WORD_CACHE_SCHEMA)
        token_to_id = self._tokenizer.get_vocab()
        self.largest_id = max(token_to_id.values())
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """Yield each non-null text's token ids, appending ``end_id`` and no other special token."""
        end_token = np.array([end_id], TOKEN_ID_DTYPE)
        for batch in batch_by_bytes(texts, _SLICE_BYTES):
            data, text_offsets = utf8_view(batch)
            word_offsets = self._word_bounds(batch, data, text_offsets)
            words = to_binary_array(data, word_offsets).dictionary_encode()
            encoded, id_offsets = utf8_view(
                self._word_ids(words.dictionary).take(words.indices)
            )
            for start, stop in pairwise(
                id_offsets[np.searchsorted(word_offsets, text_offsets)]
            ):
                yield np.concatenate(
                    [encoded[start:stop].view(TOKEN_ID_DTYPE), end_token]
                )

    def _word_bounds(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return offsets no token spans: separators before words and punctuation after letters."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word and len(data) > 1:
            prev_bytes, next_bytes = data[:-1], data[1:]
            is_boundary[:-2] = (
                _SEPARATOR_MASK[prev_bytes] & ~_POSSIBLE_WHITESPACE_MASK[next_bytes]
            )
            is_boundary[1:-1] |= (
                _LETTER_MASK[prev_bytes] & _PUNCTUATION_MASK[next_bytes]
            )
            for token in self._added_tokens:
                for index in np.flatnonzero(
                    pc.match_substring_regex(texts, re.escape(token))
                ):
                    is_boundary[offsets[index] : offsets[index + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, caching the short ones as most recently used."""
        word_indices = pc.index_in(self._memory["word"], words)
        cache_hits = word_indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[cache_hits] = False
        can_chain = self._can_chain(words)
        chained = np.flatnonzero(is_miss & can_chain)
        unchained = np.flatnonzero(is_miss & ~can_chain)
        id_arrays = [
            self._memory["ids"].filter(word_indices.is_valid()),
            self._encode_chained(words.take(chained)),
            to_binary_array(*self._encode_each(words.take(unchained))),
        ]
        ids = pa.concat_arrays(id_arrays).take(
            np.argsort(np.concatenate([cache_hits, chained, unchained]))
        )

        is_cacheable = pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_BYTES)
        recent_entries = pa.record_batch(
            [words, ids], schema=_WORD_CACHE_SCHEMA
        ).filter(is_cacheable)
        older_entries = self._memory.filter(word_indices.is_null())
        self._memory = pa.concat_batches([recent_entries, older_entries])[
            :_REMEMBERED_WORDS
        ]
        return ids

    def _can_chain(self, words: pa.Array) -> np.ndarray:
        """Return a mask of words that always start a new token, so are safe to concatenate."""
        data, offsets = utf8_view(words)
        first_bytes = data[offsets[:-1]]
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        return (
            self._by_word
            & _SEPARATOR_MASK[first_bytes]
            & ~_POSSIBLE_WHITESPACE_MASK[second_bytes]
        )

    def _encode_chained(self, words: pa.Array) -> pa.Array:
        """Encode concatenated words, which is cheaper, then split the ids by token byte length."""
        data, offsets = utf8_view(words)
        concatenated = to_binary_array(
            data, np.append(offsets[:-1:_WORDS_PER_CHAIN], offsets[-1])
        )
        ids, _ = self._encode_each(concatenated)
        return to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts directly with the library; return the flattened ids and per-text offsets."""
        encoded = [np.empty(0, TOKEN_ID_DTYPE)]
        for batch in batch_by_bytes(texts.cast(pa.string()), _TOKENIZER_BATCH_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            encoded += [
                np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings
            ]
        return np.concatenate(encoded), np.cumsum([len(ids) for ids in encoded])


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> Encoder:
    """Return this process's encoder, reused across tasks and single-threaded to fit a task's core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the config is plain byte-level BPE. Other tokenizers get unsplit texts."""

    def is_plain_token(token: dict) -> bool:
        strips_whitespace = token["lstrip"] or token["rstrip"]
        return (
            not strips_whitespace
            and re.fullmatch("[!-~]+", token["content"]) is not None
        )

    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(map(is_plain_token, config["added_tokens"]))
    )
