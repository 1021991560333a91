"""Encode text to token ids using a ``tokenizers`` file and a per-worker word cache.

A byte-level tokenizer never merges across the start of a whitespace run, or between a letter and a
comma or period. Splitting at those boundaries leaves the ids unchanged, so a repeated word costs
only a cache lookup. All other tokenizers encode whole texts.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallystar.llm.workers import lengths_to_offsets

REMEMBERED_BYTES = 32 << 20
WORDS_PER_CALL = 256

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast[str]
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, file_name: str, end_id: int, folder: str | None = None
    ) -> Vocabulary:
        """Read a tokenizer file from ``folder`` (default: ``TOKENIZER_DIR``) and broadcast it."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        return cls(
            spark.sparkContext.broadcast(path.read_text(encoding="utf-8")), end_id
        )

    def narrowest_id_type(self) -> np.dtype:
        """Return the smallest unsigned little-endian dtype that fits every token id."""
        ids = Tokenizer.from_str(self.definition.value).get_vocab().values()
        return np.min_scalar_type(max(self.end_id, max(ids))).newbyteorder("<")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``end_id`` to each. Return flat ids and text offsets."""
        ids, offsets = _get_encoder(self.definition.value).encode(
            texts.cast(pa.string())
        )
        terminated_ids = np.insert(
            ids.astype("<u4", copy=False), offsets[1:], self.end_id
        )
        return terminated_ids, offsets + np.arange(len(offsets))


class _WholeTextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )


class _WordEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, first_word_indices = _split_into_words(texts)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        num_cached = len(self._words)
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(dict_encoded.dictionary[num_cached:])]
        )
        self._words = dict_encoded.dictionary
        ids = self._ids.take(dict_encoded.indices[num_cached:])
        # Frequent words tend to appear early, so evict the newer half of the cache.
        while self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[first_word_indices]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's ids, delimited by byte length as each byte is in exactly one token."""
        options = {"is_pretokenized": True, "add_special_tokens": False}
        id_batches = (
            self._tokenizer.encode_batch_fast([list(word_batch)], **options)[0].ids
            for word_batch in batched(words.to_pylist(), WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.uint32)
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _WordEncoder | _WholeTextEncoder:
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs a task per core.
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder_cls = (
        _WordEncoder
        if _supports_word_splitting(json.loads(definition))
        else _WholeTextEncoder
    )
    return encoder_cls(tokenizer)


def _supports_word_splitting(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("end_of_word_suffix")
        and not config["model"].get("continuing_subword_prefix")
        and sum(len(token) == 1 for token in config["model"]["vocab"]) == 256
        and not any(
            re.search(r"[^!-~]|[,.]", token["content"])
            or token["rstrip"]
            or token["single_word"]
            for token in config.get("added_tokens", ())
        )
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, with leading whitespace, and the index of each text's first word."""
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = content[bounds[0] : bounds[-1]]
    data = np.frombuffer(content, np.uint8)
    bounds = bounds - bounds[0]
    current, previous = data[2:], data[1:-1]
    after_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = ((current == ord(",")) | (current == ord("."))) & after_letter
    spaces = np.flatnonzero(
        ((current == ord(" ")) | (current == ord("\n"))) & (previous > ord(" "))
    )
    is_boundary[spaces + 2] = ~np.isin(data[spaces], _WIDE_SPACE_BYTES)
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), content)
    return words, np.searchsorted(starts, bounds)
