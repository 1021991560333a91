"""Collocation mining using the set-oriented approach of SETM (Houtsma and Swami, 1995).

For each phrase length, the sorted occurrence relation is materialized in the shared checkpoint
directory and merge-joined with itself on segment and adjacent position (see ``occurrences``). The
longer phrases are then grouped and counted over the whole corpus, and a semi-join keeps only the
occurrences of frequent phrases for the next iteration. All counts are exact because phrases are
identified by ids rather than hashes.

Each run is pre-aggregated, so even the most frequent phrase produces only one partial count per
run. The set of frequent phrases grows with the corpus, so it is not broadcast: each run receives
only the frequent phrases that it contains.

Documents have ``text`` and ``lang``, and all counts are per language. Text is lowercased (A to Z
only), split into segments on ``.,;:!?`` and line breaks, and tokenized on spaces and tabs. Phrases
never cross a segment boundary, and occurrences may overlap.

- A null ``lang`` becomes ``und``. Null or empty text has no words. Long text is not truncated.
- Duplicate rows each count. Rank ties are broken by higher frequency, then by UTF-8 byte order.
- Empty input produces empty output. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_pandas_object
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    asc,
    coalesce,
    col,
    concat_ws,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tallystar.llm.occurrences import OccurrenceRun, to_list_arrays
from tallystar.llm.text import text_or_empty
from tallystar.llm.workers import (
    map_cogroups,
    map_groups,
    map_partitions,
    slice_by_text_size,
)
from tallystar.operators.combine import top_n_per_group
from tallystar.operators.frames import stack, summarize
from tallystar.operators.skew import salted_join
from tallystar.session import materialize

# Each bucket of phrases is aggregated in one task and covers at most about this many words.
WORDS_PER_BUCKET = 1 << 21
# Buckets are hash-partitioned, so the load is balanced only if each task gets several.
BUCKETS_PER_TASK = 4
# Number of partial top-N lists per language that are merged in one task.
LISTS_PER_MERGE = 64

_RUN_SCHEMA = "lang string, size long, places binary, groups binary"


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for collocation mining.

    Candidates have two to ``most_words`` words and occur at least ``least_count`` times. A
    candidate is subsumed by a longer candidate that contains it and accounts for at least
    ``absorbing_percent`` percent of its occurrences.
    """

    most_words: int = 4
    least_count: int = 30
    absorbing_percent: int = 80

    def __post_init__(self) -> None:
        if self.most_words < 2 or self.least_count < 1:
            raise ValueError(
                "a phrase has at least two words, and occurs at least once"
            )


def mine_collocations(
    documents: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the ``lang``, ``phrase``, counts and score of every candidate that is not subsumed.

    ``a`` is the phrase count and ``n`` is the total word count of its language. Splitting a phrase
    in two gives parts with counts ``l`` and ``r``, and a Dice coefficient ``2a / (l + r)`` in
    integer millionths. ``score`` is the minimum over all splits, with ties going to the leftmost.
    """
    texts_df = documents.select(
        coalesce(col("lang").cast("string"), lit("und")).alias("lang"),
        text_or_empty().alias("text"),
    )
    words_df = map_partitions(
        texts_df, _build_word_runs, f"{_RUN_SCHEMA}, word array<binary>"
    )
    runs_df = materialize(words_df.withColumn("run", monotonically_increasing_id()))
    totals_df = materialize(summarize(runs_df, ["lang"], n="sum(size)"))

    levels = []
    for frequent_df in _frequent_phrases(runs_df, config, _buckets(totals_df)):
        levels.append(
            materialize(_add_phrase_text(frequent_df, levels[-1] if levels else None))
        )
    scored_dfs = (
        _score_phrases(*pair, config) for pair in zip_longest(levels[1:], levels[2:])
    )
    joined_df = salted_join(materialize(stack(scored_dfs)), totals_df, "lang", "phrase")
    return joined_df.select("lang", "phrase", "a", "l", "r", "n", "score")


def select_top_collocations(collocations_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` highest-scoring collocations per language, with a 1-based ``rank``.

    Partial top-N lists are merged in stages, so that no task sorts all phrases of a language.
    """
    sort_order = [desc("score"), desc("a"), asc("phrase")]
    other_columns = [name for name in collocations_df.columns if name != "lang"]
    num_shards = _get_shuffle_partitions(collocations_df)
    while num_shards > 1:
        sharded_df = collocations_df.withColumn(
            "share", pmod(xxhash64("phrase"), lit(num_shards))
        )
        collocations_df = top_n_per_group(
            sharded_df, ["lang", "share"], sort_order, top_n, "rank"
        )
        num_shards = math.ceil(num_shards / LISTS_PER_MERGE)
    ranked_df = top_n_per_group(collocations_df, ["lang"], sort_order, top_n, "rank")
    return ranked_df.select("lang", col("rank").cast("long"), *other_columns)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _buckets(totals_df: DataFrame) -> dict[str, int]:
    """Return the number of similarly sized buckets for each language that needs more than one."""
    (total_words,) = totals_df.selectExpr("nvl(sum(n), 0)").first()
    bucket_size = min(
        WORDS_PER_BUCKET,
        1 + total_words // (BUCKETS_PER_TASK * _get_shuffle_partitions(totals_df)),
    )
    return dict(
        totals_df.where(f"n > {bucket_size}")
        .selectExpr("lang", f"ceil(n / {bucket_size})")
        .collect()
    )


def _frequent_phrases(
    runs_df: DataFrame, config: CollocationConfig, buckets: dict[str, int]
) -> Iterator[DataFrame]:
    """Yield the frequent phrases of each length from 1, as ``lang``, keys, ``id`` and ``count``."""
    for length in range(1, config.most_words + 1):
        key_types = (
            {"word": "binary"} if length == 1 else {"first": "long", "second": "long"}
        )
        key_schema = ", ".join(
            f"{name} array<{data_type}>" for name, data_type in key_types.items()
        )
        schema = (
            f"lang string, run long, {key_schema}, count array<long>, group array<int>"
        )
        partial_counts_df = map_partitions(
            runs_df, partial(_count_by_bucket, buckets), f"{schema}, bucket long"
        )
        merge_counts = partial(
            _merge_bucket_counts, list(key_types), config.least_count
        )
        counts_df = materialize(
            map_groups(
                partial_counts_df,
                ["lang", "bucket"],
                merge_counts,
                f"{schema}, id array<long>",
            )
        )
        exploded_phrases = inline(arrays_zip(*key_types, "id", "count"))
        yield counts_df.where("run IS NULL").select("lang", exploded_phrases)
        if length < config.most_words:
            matches_df = counts_df.where("run IS NOT NULL").select("run", "group", "id")
            schema = f"run long, {_RUN_SCHEMA}, id array<long>"
            runs_df = materialize(
                map_cogroups(runs_df, matches_df, "run", _semi_join, schema)
            )


def _build_word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize text into single-language runs of word occurrences.

    Sorting each batch by language first produces longer runs, which pre-aggregate better.
    """
    for chunk in slice_by_text_size(batch.sort_by("lang") for batch in batches):
        start = 0
        for language, row_count in zip(*pc.value_counts(chunk["lang"]).flatten()):
            run = OccurrenceRun.of_words(chunk["text"].slice(start, row_count.as_py()))
            start += row_count.as_py()
            yield pa.record_batch({"lang": pa.repeat(language, 1), **run.packed()})


def _generate_candidates(row: pa.Table | pa.RecordBatch) -> OccurrenceRun:
    """Return the occurrences to count next. Running the join twice is cheaper than storing them."""
    is_unigram_run = "word" in row.column_names
    return (
        OccurrenceRun.unpacked(row, "word")
        if is_unigram_run
        else OccurrenceRun.unpacked(row, "id").extended()
    )


def _count_by_bucket(
    buckets: dict[str, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each run's groups with their keys and partial counts, one row per non-empty bucket."""
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        run = _generate_candidates(row)
        num_buckets = buckets.get(row["lang"][0].as_py(), 1)
        hashes = hash_pandas_object(run.keys.to_pandas(), index=False, categorize=False)
        bucket_ids = (hashes.to_numpy() % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable").astype(np.int32)
        unique_buckets, lengths = np.unique(bucket_ids, return_counts=True)
        partial_counts = run.keys.append_column(
            "count", pa.array(np.bincount(run.groups))
        ).take(order)
        yield pa.record_batch(
            {
                **{
                    name: pa.repeat(row[name][0], len(unique_buckets))
                    for name in ("lang", "run")
                },
                **to_list_arrays(
                    partial_counts.append_column("group", pa.array(order)), lengths
                ),
                "bucket": unique_buckets.astype(np.int64),
            }
        )


def _merge_bucket_counts(keys: list[str], least_count: int, rows: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and assign ids to its frequent phrases.

    The frequent phrases are returned in a row with a null ``run``. Each run's row keeps only the
    groups that match a frequent phrase, along with their ids.
    """
    partial_counts = pa.table(
        {name: pc.list_flatten(rows[name]) for name in (*keys, "count", "group")}
    )
    totals = partial_counts.group_by(keys, use_threads=False).aggregate(
        [("count", "sum")]
    )
    frequent = totals.rename_columns({"count_sum": "count"}).filter(
        pc.field("count") >= least_count
    )
    ids = rows["bucket"][0].as_py() << 32 | np.arange(len(frequent))
    frequent = frequent.append_column("id", pa.array(ids))

    row_indices = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["group"]))
    candidates = partial_counts.drop_columns("count").append_column(
        "sender", pa.array(row_indices)
    )
    matches = candidates.join(
        frequent, keys, join_type="inner", use_threads=False
    ).sort_by("sender")
    matched_indices, lengths = np.unique(
        matches["sender"].to_numpy(), return_counts=True
    )
    run_matches = {
        "run": rows["run"].take(matched_indices),
        **to_list_arrays(matches.select(["group", "id"]), lengths),
    }
    phrases = {"lang": rows["lang"][:1], **to_list_arrays(frequent, [len(frequent)])}
    return pa.concat_tables(
        map(pa.table, (phrases, run_matches)), promote_options="default"
    )


def _semi_join(row: pa.Table, replies: pa.Table) -> pa.Table:
    groups, ids = (
        pc.list_flatten(replies[name].combine_chunks()) for name in ("group", "id")
    )
    filtered_run = _generate_candidates(row).semi_joined(groups.to_numpy(), ids)
    return pa.table({"run": row["run"], "lang": row["lang"], **filtered_run.packed()})


def _add_phrase_text(frequent_df: DataFrame, shorter_df: DataFrame | None) -> DataFrame:
    """Add the ``phrase`` text, its ``last`` word, and the ``heads`` and ``tails`` count arrays.

    These hold the counts of the phrase's prefixes and suffixes, from one word to the full phrase.
    """
    if shorter_df is None:
        words_df = frequent_df.selectExpr(
            "lang", "id", "string(word) AS phrase", "array(count) AS heads"
        )
        return words_df.selectExpr("*", "phrase AS last", "heads AS tails")
    prefix_df = shorter_df.selectExpr("lang", "id AS first", "phrase", "heads")
    suffix_df = shorter_df.selectExpr("lang", "id AS second", "last", "tails")
    joined_df = frequent_df.join(prefix_df, ["lang", "first"]).join(
        suffix_df, ["lang", "second"]
    )
    count_columns = {
        name: array_append(name, col("count")) for name in ("heads", "tails")
    }
    return joined_df.withColumns(
        {"phrase": concat_ws(" ", "phrase", "last"), **count_columns}
    )


def _score_phrases(
    phrases_df: DataFrame, longer_df: DataFrame | None, config: CollocationConfig
) -> DataFrame:
    """Drop subsumed phrases and score the rest by their minimum Dice coefficient.

    No phrase is more frequent than its subphrases, so checking phrases one word longer is enough.
    """
    if longer_df is not None:
        superphrases_df = longer_df.selectExpr(
            "lang", "explode(array(first, second)) AS id", "count"
        )
        max_counts_df = summarize(superphrases_df, ["lang", "id"], rival="max(count)")
        not_subsumed = (
            f"rival IS NULL OR 100BD * rival < {config.absorbing_percent}BD * count"
        )
        phrases_df = phrases_df.join(max_counts_df, ["lang", "id"], "left").where(
            not_subsumed
        )
    split_counts = "struct(k, heads[k - 1] AS l, tails[size(tails) - k - 1] AS r)"
    splits = f"transform(sequence(1, size(heads) - 1), k -> {split_counts})"
    scored_split = "struct(2000000BD * count DIV (cut.l + cut.r) AS score, cut.k k, cut.l l, cut.r r)"
    min_split = f"array_min(transform({splits}, cut -> {scored_split}))"
    return phrases_df.selectExpr(
        "lang", "phrase", "count AS a", f"inline(array({min_split}))"
    )
