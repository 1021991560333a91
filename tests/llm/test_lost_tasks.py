"""Test that jobs return the same results after task failures or loss of shuffle output."""

from itertools import islice

import pytest
from pyspark import TaskContext

from corpus_pipeline import run
from tallystar.llm.collocations import CollocationConfig, mine_collocations
from tallystar.llm.merkle import Manifest, TreeShape
from tallystar.llm.records import read_records, write_records
from tests.comparing import collect_sorted
from tests.llm.by_hand import random_text
from tests.llm.test_collocations import reference_collocations, edge_case_corpus
from tests.llm.test_merkle import FIELDS, reference_leaf, reference_manifest


@pytest.fixture
def lose_tasks(spark, monkeypatch):
    """Return a function that makes later ``mapInArrow`` tasks fail once, after their first batch."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            if not TaskContext.get().attemptNumber():
                yield from islice(func(batches), 1)
                raise RuntimeError("a loss made up for the test")
            yield from func(batches)

        return original_map_in_arrow(df, fail_first_attempt, schema)

    return lambda: monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)


@pytest.fixture
def lost_shuffles(spark, monkeypatch) -> list[int]:
    """Drop the only executor's shuffle output between each step's shuffles and its checkpoint.

    The returned list records the number of map outputs lost at each step.
    """
    dataframe_cls = type(spark.range(0))
    lost_counts = []
    original_checkpoint = dataframe_cls.checkpoint
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    sc = spark._jsc.sc()

    def checkpoint_with_shuffle_loss(df):
        first_shuffle_id = sc.newShuffleId()
        df._jdf.queryExecution().toRdd()
        shuffle_ids = range(first_shuffle_id, sc.newShuffleId())
        outputs_before = sum(map(tracker.getNumAvailableOutputs, shuffle_ids))
        tracker.removeOutputsOnExecutor(sc.env().executorId())
        lost_counts.append(
            outputs_before - sum(map(tracker.getNumAvailableOutputs, shuffle_ids))
        )
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_shuffle_loss)
    return lost_counts


@pytest.fixture(scope="module")
def sequences(spark, sample_folder) -> list[tuple]:
    """Return the baseline pipeline output with no injected failures."""
    return collect_sorted(run(spark, sample_folder))


def test_pipeline_output_is_unchanged_by_task_retries(
    spark, sample_folder, sequences, lose_tasks
):
    lose_tasks()
    assert collect_sorted(run(spark, sample_folder)) == sequences != []


def test_lost_shuffle_output_is_recomputed(
    spark, sample_folder, sequences, lost_shuffles
):
    assert collect_sorted(run(spark, sample_folder)) == sequences != []
    assert sum(lost_shuffles) > len(lost_shuffles)


def test_phrases_are_counted_once_after_task_and_shuffle_loss(
    documents, lose_tasks, lost_shuffles
):
    lose_tasks()
    rows = edge_case_corpus()
    config = CollocationConfig(3, 5)
    assert collect_sorted(
        mine_collocations(documents(*rows), config)
    ) == reference_collocations(rows, config)
    assert sum(lost_shuffles)


def test_manifest_order_is_stable_after_shuffle_loss(documents, lost_shuffles):
    rows = [
        (n % 40, random_text(n % 60, 3), ("en", None)[n % 2], "web") for n in range(150)
    ]
    proofs_df = Manifest.of(
        documents(*rows), TreeShape(FIELDS, levels_per_band=4)
    ).proofs()
    expected = reference_manifest(
        [(row[2], row[0], reference_leaf(row)) for row in rows]
    )
    assert (
        collect_sorted(proofs_df, "doc_id", "leaf", "subroot", "root", "proof")
        == expected
    )
    assert sum(lost_shuffles)


def test_partial_record_files_are_not_visible_to_readers(
    spark, documents, vocabulary, lose_tasks, tmp_path
):
    input_df = documents(*((n, random_text(n, 12)) for n in range(4000)))

    def write_and_read(name: str) -> tuple[bytes, list]:
        write_records(input_df, vocabulary, f"{tmp_path}/{name}", file_bytes=10_000)
        files = sorted(tmp_path.glob(f"{name}/records/*.rec"))
        raw_bytes = b"".join(file.read_bytes() for file in files)
        return raw_bytes, collect_sorted(read_records(spark, f"{tmp_path}/{name}"))

    baseline = write_and_read("calm")
    lose_tasks()
    assert write_and_read("lossy") == baseline
    assert list(tmp_path.glob("lossy/records/_*"))
