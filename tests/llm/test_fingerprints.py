"""Test fingerprints against a byte-by-byte rolling hash reference. All texts are synthetic."""

import random
import string
from itertools import count

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallystar.llm.fingerprints import fingerprint, fingerprint_similarity
from tallystar.llm.hashing import GOLDEN_GAMMA, mix64
from tests.comparing import collect_sorted
from tests.llm.by_hand import edited, random_text

BASE64_ALPHABET = f"{string.ascii_letters}{string.digits}+/"


def reference_signatures(text: str | None, max_chunks: int) -> str:
    window, hashes = 0, []
    for byte in (text or "").encode() + bytes(7):
        window = window >> 8 | byte << 56
        mixed = (window + 1) * int(GOLDEN_GAMMA) % 2**64
        hashes.append(mixed ^ mixed >> 32)

    def compute_signature(block_size: int) -> str:
        chunk_sums = [0]
        for value in hashes[:-1]:
            chunk_sums[-1] += value
            if value < 2**64 // block_size:
                chunk_sums.append(0)
        chunk_sums[-1] += hashes[-1]
        chunk_hashes = mix64(
            np.array([total % 2**64 for total in chunk_sums], np.uint64)
        )
        return "".join(BASE64_ALPHABET[value % 64] for value in chunk_hashes)

    size = next(2**n for n in count(2) if len(compute_signature(2**n)) <= max_chunks)
    return ":".join([str(size), *map(compute_signature, (size, 2 * size, 4 * size))])


def reference_similarity(left: str, right: str) -> float:
    parsed = (left.split(":"), right.split(":"))
    a, b = ({int(parts[0]) << n: parts[n + 1] for n in range(3)} for parts in parsed)
    if left == right or not a.keys() & b.keys():
        return float(left == right)
    a, b = (by_size[min(a.keys() & b.keys())] for by_size in (a, b))
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    max_length = max(len(a), len(b))
    return max(max_length - row[-1] - 1, 0) / max_length


@pytest.fixture
def compared(frame):
    """Compute the similarity of each text pair and assert that it matches the reference."""

    def compute_similarities(pairs) -> list[float]:
        pairs_df = frame(
            "n int, a string, b string", *((n, *pair) for n, pair in enumerate(pairs))
        )
        fingerprints_df = pairs_df.withColumns(
            {name: fingerprint(col(name)) for name in "ab"}
        )
        rows = collect_sorted(
            fingerprints_df.withColumn(
                "alike", fingerprint_similarity(col("a"), col("b"))
            )
        )
        for _, a, b, similarity in rows:
            assert (
                similarity == reference_similarity(a, b) == reference_similarity(b, a)
            )
        return [row[-1] for row in rows]

    return compute_similarities


@pytest.mark.parametrize("most_chunks", [64, 5])
def test_edge_cases_match_reference_regardless_of_adjacent_rows(documents, most_chunks):
    texts = [None, "", "a", "\0" * 99, "größe 😀" * 40, "ab" * 9000, "a line\n" * 500]
    texts += [
        random_text(0, 30_000),
        *(random_text(n, n * n) for n in range(25)),
        random_text(3, 9),
        "",
    ]
    input_df = documents(*enumerate(texts))
    fingerprints_df = input_df.withColumn(
        "signed", fingerprint(col("text"), most_chunks)
    )
    actual = [value for _, value in collect_sorted(fingerprints_df, "doc_id", "signed")]
    assert fingerprints_df.columns[:-1] == input_df.columns
    for value, text in zip(actual, texts, strict=True):
        assert value.rpartition(":")[0] == reference_signatures(text, most_chunks)
    assert len(set(actual)) == len({text or "" for text in texts})


def test_similarity_tracks_text_overlap(compared):
    rng = random.Random(1)
    lengths = [rng.randint(60, 3000) for _ in range(40)]
    texts = [
        (random_text(n, length), random_text(-n - 1000, length))
        for n, length in enumerate(lengths)
    ]
    for overlap, low, high in ((0.9, 0.82, 0.92), (0.5, 0.42, 0.55), (0, 0, 0.04)):
        offsets = [int(overlap * len(text)) for text, _ in texts]
        scores = compared(
            (a, a[:offset] + b[offset:]) for (a, b), offset in zip(texts, offsets)
        )
        assert (
            low <= np.mean(scores) <= high
            and max(abs(s - overlap) for s in scores) < 0.3
        )


def test_edited_long_text_is_similar_but_not_identical(compared):
    text = random_text(1, 800_000)
    variants = ["Preface. " + text, text + " The end.", edited(text, 2, 3)]
    assert all(
        0.8 < score < 1 for score in compared((text, variant) for variant in variants)
    )


def test_similarity_requires_compatible_block_sizes(compared):
    text = random_text(5, 20_000)
    half_score, short_score, full_score = compared(
        (text, text[:end]) for end in (len(text) // 2, 500, None)
    )
    assert 0.3 < half_score < 0.7 and (short_score, full_score) == (0, 1)


def test_single_chunk_texts_have_no_false_positives(compared):
    assert set(compared((chr(n) * 999, "~" * 999) for n in range(200, 500))) <= {0}
    assert compared([(None, ""), ("", "a")]) == [1, 0]


def test_handles_null_fingerprints_and_empty_input(frame, documents):
    pairs_df = frame("a string, b string", (None, "4:a:a:a:0"), (None, None))
    assert collect_sorted(
        pairs_df.select(fingerprint_similarity(col("a"), col("b")))
    ) == [(None,), (None,)]
    assert not collect_sorted(documents().select(fingerprint(col("text"))))
