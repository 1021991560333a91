"""Tests for base counts, quantile sketches and adaptive thresholds. The low-quality data is synthetic."""

import random
import unicodedata
from collections import Counter

import numpy as np
import pytest

from tallystar.llm import quality
from tallystar.llm.quality import (
    COUNT_COLUMNS,
    evaluate_quality,
    filter_by_quality,
    build_quality_sketches,
)
from tallystar.llm.quantiles import merge, estimate_quantiles, build_sketch
from tallystar.llm.queries import quality_verdicts
from tests.comparing import sort_rows, collect_sorted
from tests.llm.by_hand import random_text, words


def reference_counts(doc_id, text):
    tokens = words(text)
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def tabular_text(seed: int) -> str:
    return random_text(seed, 100).replace(" ", " | ")


def test_counts_match_reference_on_sample_and_edge_cases(documents, sample_documents):
    rng = random.Random(2)
    texts = [
        None,
        "",
        " \t\n",
        "a " * 6,
        "😀é\xa0x\x0b<y>\r\n \n \nz\nz\nz ",
        random_text(1, 40_000) * 2,
    ]
    texts += ["".join(rng.choices(["a ", "b ", "a\n"], k=n)) for n in range(60)]
    rows = [*enumerate(texts), (4, texts[4]), (None, random_text(3, 30))]
    rows += [(document["doc_id"], document["text"]) for document in sample_documents]
    evaluated_df = evaluate_quality(documents(*((*row, None, None) for row in rows)))
    expected = sort_rows(reference_counts(*row) for row in rows)
    assert (
        collect_sorted(evaluated_df, "doc_id", *COUNT_COLUMNS, "base_failed")
        == expected
    )
    assert not evaluated_df.filter("kept IS NULL OR (kept AND base_failed)").count()


def test_merged_sketches_estimate_quantiles_within_one_percent(frame):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 4000), np.zeros(1001))
    values_df = frame(
        "g int, part int, value double", *((0, n % 7, v) for n, v in enumerate(values))
    )
    sketches_df = build_sketch(values_df, ["g", "part"])
    assert collect_sorted(merge(sketches_df, ["g"])) == collect_sorted(
        build_sketch(values_df, ["g"])
    )
    (estimates,) = collect_sorted(
        estimate_quantiles(sketches_df, ["g"], a=0.1, b=0.5, c=0.99), "a", "b", "c"
    )
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert list(estimates) == pytest.approx(exact, rel=0.01)


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_thresholds_adapt_to_each_source(documents, monkeypatch, most_broadcast):
    monkeypatch.setattr(quality, "MOST_BROADCAST_GROUPS", most_broadcast)
    essays = [(n, random_text(n, 100), "en", "essays") for n in range(600)]
    tables = [(1000 + n, tabular_text(n), "en", None) for n in range(120)]
    outliers = [
        (2000, tabular_text(0), "en", "essays"),
        (2001, tabular_text(0), "en", "tiny"),
    ]
    outliers += [
        (2002, random_text(1, 100).upper(), None, "tiny"),
        (2003, None, None, None),
    ]
    outliers += [
        (
            2004,
            " ".join(f"{word} {word}" for word in words(random_text(3, 50))),
            "en",
            "essays",
        )
    ]
    valid_rows = [
        *essays,
        *tables,
        essays[0],
        (None, random_text(2, 100), None, "tiny"),
    ]
    input_df = documents(*valid_rows, *outliers)
    filtered_df = filter_by_quality(input_df)
    assert filtered_df.columns == input_df.columns
    assert collect_sorted(filtered_df, "doc_id", "text", "lang", "source") == sort_rows(
        valid_rows
    )


def test_equal_medians_with_different_spreads_give_different_thresholds(documents):
    def make_capitalized_text(seed: int, count: int) -> str:
        tokens = words(random_text(seed, 200))
        return " ".join([*map(str.title, tokens[:count]), *tokens[count:]])

    low_variance = [
        (n, make_capitalized_text(n, 19 + n % 3), "en", "steady") for n in range(150)
    ]
    high_variance = [
        (n, make_capitalized_text(n, 10 + n % 21), "en", "varied") for n in range(150)
    ]
    probes = [
        (999, make_capitalized_text(0, 70), "en", source)
        for source in ("steady", "varied")
    ]
    filtered_df = filter_by_quality(documents(*low_variance, *high_variance, *probes))
    assert collect_sorted(filtered_df.groupBy("source").count()) == [
        ("steady", 150),
        ("varied", 151),
    ]


def test_verdicts_match_exact_quartiles_within_sketch_error(spark, larger_folder):
    policy = quality.QualityPolicy(least_documents=20)
    groups = {}
    documents_df = spark.read.parquet(f"{larger_folder}/documents.parquet")
    for doc_id, text, language, source in collect_sorted(
        documents_df, "doc_id", "text", "lang", "source"
    ):
        _, *counts, failed = reference_counts(doc_id, text)
        tokens, categories = words(text), list(
            map(unicodedata.category, "".join(words(text)))
        )
        metrics = dict(
            zip(COUNT_COLUMNS, counts), doc_id=doc_id, n_capitals=categories.count("Lu")
        ) | {
            "n_non_letters": sum(category[0] not in "LM" for category in categories),
            "n_stutters": sum(a == b for a, b in zip(tokens, tokens[1:])),
            "n_lines": sum(bool(words(line)) for line in text.split("\n")),
        }
        for group_key in () if failed else ((), (language,), (language, source)):
            groups.setdefault(group_key, []).append(metrics)

    def reference_passing_ids(error: float):
        for key in (key for key in groups if len(key) == 2):
            baseline = next(
                groups[key[:n]] for n in (2, 1, 0) if len(groups[key[:n]]) >= 20
            )
            passing = groups[key]
            for rule in policy.rules:
                numerators, sizes = np.array(
                    [(m[rule.numerator], m[rule.denominator]) for m in baseline]
                ).T
                q1, q3 = np.quantile(
                    numerators / sizes, [0.25, 0.75], method="inverted_cdf"
                )
                q1, q3 = q1 * (1 - error), q3 * (1 + error)
                median_size = np.quantile(sizes, 0.5, method="inverted_cdf")
                margin = (
                    policy.reach
                    * max(q3 - q1, 1 / median_size, 0.02 * q3)
                    * (1 + 2 * error)
                )

                def is_within_bounds(m: dict) -> bool:
                    ratio = m[rule.numerator] / m[rule.denominator]
                    deviation = max(ratio - q3, q1 - ratio if rule.two_sided else 0)
                    return (
                        deviation
                        <= margin * max(median_size / m[rule.denominator], 1) ** 0.5
                    )

                passing = list(filter(is_within_bounds, passing))
            yield from ((m["doc_id"],) for m in passing)

    strict_ids = set(reference_passing_ids(-0.01))
    lenient_ids = set(reference_passing_ids(0.01))
    assert (
        strict_ids
        <= set(
            collect_sorted(
                evaluate_quality(documents_df, policy).filter("kept"), "doc_id"
            )
        )
        <= lenient_ids
    )
    assert (
        len(lenient_ids) - 10 < len(strict_ids)
        and len(lenient_ids) < len(groups[()]) - 10
    )


def test_historical_sketches_set_thresholds_for_small_batch(documents):
    history_df = build_quality_sketches(
        documents(*((n, random_text(n, 100)) for n in range(200)))
    )
    batch_df = documents((1, tabular_text(1)), (2, tabular_text(2)))
    assert collect_sorted(evaluate_quality(batch_df), "every(kept)") == [(True,)]
    assert collect_sorted(
        evaluate_quality(batch_df, history=history_df), "any(kept)"
    ) == [(False,)]


def test_verdicts_agree_with_labels(spark, larger_folder):
    labels_df = spark.read.parquet(f"{larger_folder}/labels.parquet")
    evaluated_df = (
        quality_verdicts(spark, larger_folder)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        collect_sorted(
            evaluated_df.selectExpr("quality", "int(kept) AS n")
            .groupBy("quality")
            .avg("n")
        )
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_empty_input_returns_no_rows(documents):
    assert not collect_sorted(evaluate_quality(documents())) + collect_sorted(
        filter_by_quality(documents())
    )
