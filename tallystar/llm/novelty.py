"""Measure a string's marginal compressed size, using a Zstandard dictionary of identifier words.

A Zstandard match costs about three bytes, so it saves almost nothing on the short words that make
up identifiers. Each character is therefore expanded to four bytes. Any substring of a word is then
worth matching, and the compressed size reflects the number of fragments needed to encode a string:
few for an identifier, and roughly one per two characters for a random key.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

from tallystar.llm.hashing import mix64
from tallystar.llm.text import text_or_empty

COMPRESSION_LEVEL = 19

_WIDE_CODES = mix64(np.arange(1, 257, dtype=np.uint64)).astype("<u4")
_IDENTIFIER_WORD_PATTERN = r"[A-Z]{3,}(?![a-z])|[A-Za-z][a-z]{2,}"


def load_vocabulary_words(
    file_name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None
) -> list[str]:
    """Load words from a token rank file in ``folder`` or ``TOKENIZER_DIR``, most frequent first."""
    lines = (
        Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_bytes().splitlines()
    )
    tokens = b" ".join(base64.b64decode(line.split()[0]) for line in lines)
    return list(
        dict.fromkeys(
            map(
                str.lower,
                re.findall(_IDENTIFIER_WORD_PATTERN, tokens.decode("latin-1")),
            )
        )
    )


def learn_identifiers(documents: DataFrame, count: int = 30_000) -> list[str]:
    """Return the top ``count`` identifier words by document frequency, most frequent first.

    A word must occur in at least two documents, so a key cannot add itself to the dictionary.
    """
    matches = regexp_extract_all(text_or_empty(), lit(_IDENTIFIER_WORD_PATTERN), 0)
    words = documents.select(
        explode(array_distinct(transform(matches, lower))).alias("word")
    )
    doc_frequencies = words.groupBy("word").count().filter("count > 1")
    return [
        word for word, _ in doc_frequencies.orderBy(desc("count"), "word").take(count)
    ]


def build_dictionary(words: Sequence[str]) -> str:
    """Build a compression dictionary from words given most frequent first.

    The order is reversed because matches near the end of the dictionary are the cheapest.
    """
    return " ".join(reversed(words))


def normalize_identifiers(text: str) -> str:
    """Lowercase the identifier words in the text and remove underscores and hyphens."""
    return re.sub(
        "[_-]",
        "",
        re.sub(_IDENTIFIER_WORD_PATTERN, lambda match: match[0].lower(), text),
    )


def marginal_compressed_sizes(
    dictionary: str, context: str, *strings: str
) -> list[int]:
    """Return the number of compressed bytes each string adds when appended to ``context``."""

    def compressed_size(suffix: str) -> int:
        return len(
            _get_compressor(dictionary).compress(_widen_bytes(f"{context}\n{suffix}"))
        )

    baseline_size = compressed_size("")
    return [compressed_size(string) - baseline_size for string in strings]


def _widen_bytes(text: str) -> bytes:
    return _WIDE_CODES[np.frombuffer(text.encode(), np.uint8)].tobytes()


@lru_cache(maxsize=2)
def _get_compressor(dictionary: str) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(
        _widen_bytes(dictionary), zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, dict_data=zstd_dict, write_content_size=False
    )
