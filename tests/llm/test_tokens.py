"""Tests that word-level caching does not change token ids."""

import os
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallystar.llm import tokens
from tallystar.llm.tokens import Vocabulary
from tests.llm.by_hand import random_text

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00,.'!1aZé😀\x85\xa0\u1680\u2003\u2028\u205f\u3000",
    *("'s", "'ll", "the", "  ", "\n\n", "...", "<|endoftext|>"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(
    max_size=30
)


def encode_texts(vocabulary, texts) -> list[list[int]]:
    ids, offsets = vocabulary.encode(pa.array(["skipped", *texts])[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=6))
def test_cached_encoding_matches_full_text_encoding(vocabulary, encode, texts):
    assert encode_texts(vocabulary, texts) == list(map(encode, texts))


def test_cache_eviction_does_not_change_ids(vocabulary, encode, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    for seed in range(12):
        text = random_text(seed // 2, 200)
        assert encode_texts(vocabulary, [text]) == [encode(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    texts = ["Two  Words, here.", ""]
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert (
        encode_texts(Vocabulary.load(spark, "word_bpe_49k.json", 7), texts) == expected
    )
