"""Quality filters with adaptive thresholds per language and source. Built-in functions only.

Two base rules apply to every document: it needs at least ten words, and at most 20% of them may
fall in repeated five-word windows. Every other rule compares a ratio with interquartile range (IQR)
fences for the document's language and source. Unlike a fixed percentile, fences reject nothing when
all documents are good. No rule has its own cutoff or width: both are derived from the sketches.

Input columns are ``doc_id``, ``text``, ``lang`` and ``source``.

- Null or empty text has no words, so it fails the base rules. Long texts are not truncated.
- A null ``lang`` or ``source`` forms its own group. A null ``doc_id`` is passed through.
- Duplicate rows are each counted and evaluated, and get identical results.
- Empty input produces empty output. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallystar.llm.quantiles import RELATIVE_ERROR, estimate_quantiles, build_sketch
from tallystar.llm.text import WORD_PATTERN, text_or_empty, bind_once, split_words
from tallystar.operators.skew import salted_join
from tallystar.session import materialize

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEATED_PERCENT = 20
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each group needs a hash plus three doubles per sketch, so this caps the broadcast at several MB.
MOST_BROADCAST_GROUPS = 20_000

# No rule counts these characters, so they are stripped in one pass before classifying the rest.
_PLAIN_TEXT_PATTERN = "[a-z ]+"


@dataclass(frozen=True)
class Rule:
    """An outlier check on the ratio of two counts. Upper bound only, unless ``two_sided``."""

    name: str
    numerator: str
    denominator: str
    two_sided: bool = False

    def ratio(self) -> Column:
        """Return the ratio, or null if the denominator is 0."""
        return try_divide(col(self.numerator), col(self.denominator))


@dataclass(frozen=True)
class QualityPolicy:
    """Quality rules and their outlier fences, set ``reach`` spreads beyond the quartiles.

    The spread is the group's IQR. When nearly all documents score 0, the IQR only shows that an
    event occurs less than once per document, so the spread is floored at one count in the group's
    median-sized document. Smaller documents have noisier ratios, so their fences widen with the
    standard error. A group with fewer than ``least_documents`` documents falls back to the merged
    sketch of its language, and then to that of the corpus.
    """

    rules: Sequence[Rule] = (
        Rule("word_length", "word_chars", "n_words", two_sided=True),
        Rule("symbols", "n_symbols", "n_words"),
        Rule("capitals", "n_capitals", "word_chars"),
        Rule("non_letters", "n_non_letters", "word_chars"),
        Rule("stutter", "n_stutters", "n_words"),
        Rule("duplicate_lines", "n_dup_lines", "n_lines"),
    )
    reach: float = 8.0
    least_documents: int = 100


def evaluate_quality(
    documents: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    history: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``failed_rules`` per row.

    ``history`` is the output of ``build_quality_sketches`` for earlier documents. It is merged with
    the sketches of ``documents``.
    """
    evaluated_df = _apply_quality_rules(
        _with_quality_metrics(documents, col("doc_id")), policy, history
    )
    return evaluated_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def filter_by_quality(
    documents: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    history: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    metrics_df = _with_quality_metrics(documents, struct("*").alias("row"))
    return (
        _apply_quality_rules(metrics_df, policy, history).filter("kept").select("row.*")
    )


def build_quality_sketches(
    documents: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Sketch each ratio and denominator by language and source, excluding base rule failures."""
    return _sketch_metrics(_with_quality_metrics(documents, col("doc_id")), policy)


def _with_quality_metrics(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    text = text_or_empty()
    unusual = regexp_replace(text, _PLAIN_TEXT_PATTERN, "")
    counts = bind_once(
        split_words(text),
        lambda words: bind_once(unusual, partial(_text_counts, text, words)),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    metrics_df = documents.select(
        passthrough_col, "lang", "source", inline(array(counts))
    )
    return metrics_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def _text_counts(text: Column, words: Column, unusual: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": _count_characters(unusual, "[#*$%&|<>]"),
        "n_capitals": _count_characters(unusual, r"\p{Lu}"),
        "n_non_letters": _count_characters(unusual, r"[^\p{L}\x20\x09-\x0D\p{M}]"),
        "n_stutters": size(
            F.filter(words, lambda word, index: word == get(words, index - 1))
        ),
        "n_lines": size(lines),
        "n_dup_lines": bind_once(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_window_words(words),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_characters(text: Column, character_class: str) -> Column:
    return regexp_count(text, lit(character_class))


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _window_hashes(word_hashes: Column) -> Column:
    """Combine word hashes into one hash per sliding window, so each word is hashed only once."""

    def combine_hashes(window_hash: Column, start: Column) -> Column:
        for offset in range(1, WINDOW_WORDS):
            window_hash = shiftleft(window_hash, 1).bitwiseXOR(
                get(word_hashes, start + offset)
            )
        return window_hash

    return transform(
        F.slice(word_hashes, 1, size(word_hashes) - (WINDOW_WORDS - 1)), combine_hashes
    )


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    A hash check rules out most texts. For the rest, windows are sorted to make duplicates adjacent.
    """
    starts = sequence(lit(1), size(words) - (WINDOW_WORDS - 1))
    hashes = bind_once(transform(words, lambda word: xxhash64(word)), _window_hashes)

    def build_window(start: Column) -> Column:
        content = concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
        return struct(content.alias("content"), start.alias("start"))

    def find_repeated_starts(windows: Column) -> Column:
        def is_duplicate(current: Column, index: Column) -> Column:
            previous = get(windows, index - 1)
            following = get(windows, index + 1)
            return (current["content"] == previous["content"]) | (
                current["content"] == following["content"]
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        new_word_counts = transform(
            repeated_starts,
            lambda start, index: least(
                start - get(repeated_starts, index - 1), lit(WINDOW_WORDS)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    exact_count = bind_once(
        bind_once(sort_array(transform(starts, build_window)), find_repeated_starts),
        count_covered_words,
    )
    too_short = size(words) <= WINDOW_WORDS
    return (
        when(too_short, 0)
        .when(bind_once(hashes, _count_duplicates) == 0, 0)
        .otherwise(exact_count)
    )


def _sketch_metrics(metrics_df: DataFrame, policy: QualityPolicy) -> DataFrame:
    metric_cols = {
        rule.denominator: col(rule.denominator).cast("double") for rule in policy.rules
    }
    metric_cols |= {rule.name: rule.ratio() for rule in policy.rules}
    metric_structs = (
        struct(lit(name).alias("rule"), v.alias("value"))
        for name, v in metric_cols.items()
    )
    values_df = metrics_df.filter("NOT base_failed").select(
        "lang", "source", inline(array(*metric_structs))
    )
    return build_sketch(values_df, ["lang", "source", "rule"])


def _compute_quartiles(sketches: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Compute quartiles per group and rule from the most specific sketch with enough documents."""
    sketches = materialize(sketches.withColumn("language_rule", struct("lang", "rule")))

    def aggregate_level(name: str, min_count: int, *keys: str) -> DataFrame:
        quantiles_df = estimate_quantiles(
            sketches, [*keys, "rule"], low=0.25, median=0.5, high=0.75
        )
        quartiles = when(col("count") >= min_count, struct("low", "median", "high"))
        return quantiles_df.select(*keys, "rule", quartiles.alias(name))

    groups_df = aggregate_level(
        "of_group", policy.least_documents, "language_rule", "lang", "source"
    )
    languages_df = aggregate_level(
        "of_language", policy.least_documents, "language_rule"
    ).drop("rule")
    # Salt the language join, since one language may have most of the sources.
    # Broadcast the corpus level, which has only one row per rule.
    levels_df = salted_join(
        materialize(groups_df), languages_df, "language_rule", "source"
    ).join(broadcast(aggregate_level("of_corpus", 0)), "rule")
    most_specific = coalesce("of_group", "of_language", "of_corpus")
    quartiles_by_rule = map_from_entries(collect_list(struct("rule", most_specific)))
    return materialize(
        levels_df.groupBy(_group_key()).agg(quartiles_by_rule.alias("usual"))
    )


def _group_key() -> Column:
    return xxhash64(to_json(struct("lang", "source"))).alias("group")


def _apply_quality_rules(
    metrics_df: DataFrame, policy: QualityPolicy, history: DataFrame | None
) -> DataFrame:
    metrics_df = materialize(
        metrics_df.withColumn("row_number", monotonically_increasing_id())
    )
    sketches = _sketch_metrics(metrics_df, policy)
    quartiles_df = _compute_quartiles(
        sketches if history is None else sketches.unionByName(history), policy
    )
    keyed_df = metrics_df.select("*", _group_key())
    if quartiles_df.count() <= MOST_BROADCAST_GROUPS:
        joined_df = keyed_df.join(broadcast(quartiles_df), "group", "left")
    else:
        joined_df = salted_join(keyed_df, quartiles_df, "group", "row_number")
    failures = (when(_is_outlier(rule, policy), rule.name) for rule in policy.rules)
    evaluated_df = joined_df.withColumn("failed_rules", array_compact(array(*failures)))
    return evaluated_df.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def _is_outlier(rule: Rule, policy: QualityPolicy) -> Column:
    q1, q3 = (col("usual")[rule.name][quartile] for quartile in ("low", "high"))
    median_size = col("usual")[rule.denominator]["median"]
    # The quartiles are only accurate to the width of their sketch bucket.
    spread = greatest(q3 - q1, try_divide(lit(1), median_size), 2 * RELATIVE_ERROR * q3)
    noise_factor = sqrt(greatest(try_divide(median_size, rule.denominator), lit(1.0)))
    margin = policy.reach * spread * noise_factor
    too_high = rule.ratio() > q3 + margin
    return too_high | (rule.ratio() < q1 - margin) if rule.two_sided else too_high
