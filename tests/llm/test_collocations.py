"""Test collocation mining against brute-force n-gram counts. Texts defined here are synthetic."""

import random
import re
from collections import Counter

import pytest

from tallystar.llm import collocations
from tallystar.llm.collocations import (
    CollocationConfig,
    select_top_collocations,
    mine_collocations,
)
from tallystar.llm.queries import top_collocations
from tallystar.llm.queries_sql import TOP_COLLOCATIONS
from tests.comparing import assert_matches_sql, sort_rows, collect_sorted


def reference_collocations(rows: list[tuple], config: CollocationConfig) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for _, text, language in rows:
        language = "und" if language is None else language
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            totals[language] += len(words)
            for length in range(1, config.most_words + 1):
                starts = range(len(words) - length + 1)
                counts.update(
                    (language, words[start : start + length]) for start in starts
                )
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= config.least_count
    }
    subsumed = {
        (language, subphrase)
        for (language, words), freq in candidates.items()
        for subphrase in (words[i:j] for j in range(len(words) + 1) for i in range(j))
        if subphrase != words
        and 100 * freq >= config.absorbing_percent * counts[language, subphrase]
    }
    results = []
    for language, words in candidates.keys() - subsumed:
        freq, split_points = counts[language, words], range(1, len(words))
        split_counts = (
            (counts[language, words[:k]], counts[language, words[k:]])
            for k in split_points
        )
        left, right = min(split_counts, key=lambda pair: 2_000_000 * freq // sum(pair))
        score = 2_000_000 * freq // (left + right)
        results.append(
            (language, " ".join(words), freq, left, right, totals[language], score)
        )
    return sort_rows(results)


def edge_case_corpus() -> list[tuple]:
    rng = random.Random(7)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "😀",
        "x\xa0y",
        "\0",
        "New York City",
        "san jose",
        "c-d",
    ]
    separators = [" "] * 25 + ["\t", "  ", *".,;:!?\n\x0b\x0c\r"]

    def generate_text(length: int) -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(length)
        )

    languages = ["en", "en", "de", None, "und", ""]
    rows = [
        (n, generate_text(rng.randrange(80)), rng.choice(languages)) for n in range(150)
    ]
    rows += [
        (None, None, None),
        (1, "", "empty"),
        (2, " .,", "empty"),
        (3, "rare words", "xx"),
    ]
    return [
        *rows,
        *[rows[0]] * 3,
        (4, "la " * 50_000, "long"),
        (5, "one. " * 50, "single"),
    ]


@pytest.mark.parametrize(
    "rules",
    [CollocationConfig(4, 3), CollocationConfig(5, 1, 50), CollocationConfig(2, 30)],
)
def test_edge_cases_match_brute_force(documents, monkeypatch, rules):
    monkeypatch.setattr(collocations, "WORDS_PER_BUCKET", 8000)
    rows = edge_case_corpus()
    assert collect_sorted(
        mine_collocations(documents(*rows), rules)
    ) == reference_collocations(rows, rules)


def test_sample_matches_sql(spark, larger_folder):
    top_df = top_collocations(spark, larger_folder)
    assert assert_matches_sql(top_df, larger_folder, TOP_COLLOCATIONS)


def test_multi_stage_top_k_breaks_ties_by_count_and_byte_order(frame, monkeypatch):
    monkeypatch.setattr(collocations, "LISTS_PER_MERGE", 2)
    rng = random.Random(2)
    rows = [
        (language, f"{initial} {number}", rng.randrange(2), rng.randrange(2))
        for language in ("en", "de")
        for initial in "zZé😀\uffff"
        for number in range(12)
    ]
    top_df = select_top_collocations(
        frame("lang string, phrase string, a long, score long", *rows), 20
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[3], -row[2], row[1].encode()))
    assert collect_sorted(top_df, "lang", "rank", "phrase") == [
        (language, rank, phrase)
        for language in ("de", "en")
        for rank, phrase in enumerate(
            [row[1] for row in sorted_rows if row[0] == language][:20], 1
        )
    ]


def test_scores_are_exact_beyond_64_bits(frame):
    freq = 10**17 + 1
    left = 3 * 10**17
    right = 10**17 + 5
    schema = "lang string, id long, phrase string, count long, heads array<long>, tails array<long>"
    phrases_df = frame(schema, ("en", 0, "x y", freq, [left, freq], [right, freq]))
    longer_phrases_df = frame(
        "lang string, first long, second long, count long", ("en", 0, 1, 8 * 10**16)
    )
    scored_df = collocations._score_phrases(
        phrases_df, longer_phrases_df, CollocationConfig()
    )
    assert collect_sorted(scored_df, "score") == [(499_999,)]


def test_empty_input_returns_no_rows(documents):
    assert not collect_sorted(
        select_top_collocations(mine_collocations(documents()), 10)
    )
