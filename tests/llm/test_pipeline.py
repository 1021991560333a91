"""Tests for the pipeline from raw documents to sequences. The low-quality data is synthetic."""

from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import STAGES, mix_sources, pack_sequences, run
from tallystar.llm import queries
from tests.comparing import collect_sorted
from tests.llm.by_hand import edited, random_text


def test_each_stage_processes_previous_stage_output(spark, documents, encode, tmp_path):
    clean = [
        (n, random_text(n, 150), "en", ("a", "b", None)[n % 3]) for n in range(120)
    ]
    clean += [
        (None, random_text(500, 150), None, None),
        (120, random_text(501, 20_000), "en", "a"),
    ]
    low_quality = [
        (200, None),
        (201, ""),
        (202, "spam " * 99),
        (203, random_text(9, 99).replace(" ", "### ")),
    ]
    exact_duplicates = [(-1, clean[1][1]), clean[2]]
    near_duplicates = [(300, edited(clean[3][1], 1, 1))]
    df = input_df = documents(*clean, *low_quality, *exact_duplicates, *near_duplicates)
    counts_by_stage = {}
    for name, stage in STAGES:
        assert df.columns == input_df.columns
        stage(spark, df, "").write.parquet(f"{tmp_path}/{name}")
        df = spark.read.parquet(f"{tmp_path}/{name}")
        counts_by_stage[name] = Counter(row[0] for row in collect_sorted(df, "doc_id"))

    assert counts_by_stage["quality_rules"] == Counter(
        row[0] for row in clean + exact_duplicates + near_duplicates
    )
    assert counts_by_stage["exact_dedup"] == Counter(
        row[0] for row in clean + near_duplicates
    )
    assert counts_by_stage["near_dedup"] == Counter(row[0] for row in clean)
    sample_counts = counts_by_stage["mix_sources"]
    assert (
        set(sample_counts) <= set(counts_by_stage["near_dedup"])
        and max(sample_counts.values()) == 2
    )
    token_counts = {
        n: sample_counts[n] * len(encode(text))
        for n, text, *_ in clean
        if sample_counts[n]
    }
    assert dict(collect_sorted(df.groupBy("doc_id").sum("length"))) == token_counts


@pytest.mark.parametrize("stored", [True, False], ids=["from files", "chained"])
def test_sequences_follow_curriculum_with_minimal_padding(
    spark, larger_folder, tmp_path, stored
):
    mixed_df = mix_sources(
        spark, spark.read.parquet(f"{larger_folder}/documents.parquet"), ""
    )
    if stored:
        mixed_df.write.option("maxRecordsPerFile", 200).parquet(f"{tmp_path}/mixed")
        mixed_df = spark.read.parquet(f"{tmp_path}/mixed")
    packed = collect_sorted(
        pack_sequences(spark, mixed_df, ""), "piece", "doc_id", "sequence_id", "length"
    )
    planned = collect_sorted(
        queries.source_mix(spark, larger_folder), "doc_id", "explode(positions)"
    )
    orderings = (
        [row[2] for row in packed if row[0] == 0],
        [position for _, position in planned],
    )
    assert (
        np.corrcoef(*(np.argsort(np.argsort(values)) for values in orderings))[0, 1]
        > 0.95
    )
    assert (
        len({row[2] for row in packed})
        <= sum(row[3] for row in packed) / 2048 * 1.005 + 1
    )


def test_pipeline_handles_empty_input(spark, documents, tmp_path):
    documents().write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = run(spark, str(tmp_path))
    assert "sequence_id" in packed_df.columns and not packed_df.count()


@pytest.mark.parametrize(
    "query", [queries.formatted_chats, queries.source_mix, queries.quality_verdicts]
)
def test_native_operators_start_no_python_worker(
    spark, sample_folder, monkeypatch, query
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
    assert collect_sorted(query(spark, sample_folder))
