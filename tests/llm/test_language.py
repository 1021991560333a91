"""Test language ID accuracy, sparsity and calibration. Languages defined here are synthetic."""

import pickle
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallystar import Tables
from tallystar.llm.ftrl import Ftrl, select_temperature, softmax, temperature_losses
from tallystar.llm.language import (
    CharNgramHasher,
    TrainingConfig,
    identify_language,
    train_language_model,
)
from tallystar.llm.queries import language_predictions
from tests.comparing import collect_sorted
from tests.llm.by_hand import random_text

ALPHABETS = {"xa": "aeinrst", "xb": "aouklmz", "xc": "абвгде"}


def test_held_out_predictions_are_accurate_without_label_leakage(spark, larger_folder):
    documents_df = spark.read.parquet(f"{larger_folder}/documents.parquet")
    true_labels = dict(collect_sorted(documents_df, "doc_id", "lang"))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_label = when(col("doc_id").isin(held_out_ids), "leak").otherwise(col("lang"))
    tables = Tables.from_frames(
        spark, documents=documents_df.withColumn("lang", masked_label)
    )
    predictions = language_predictions(spark, tables).collect()
    held_out_rows = [row for row in predictions if row.held_out]
    assert (
        len(predictions) == len(true_labels)
        and {row.doc_id for row in held_out_rows} == held_out_ids
    )
    accuracy = np.mean(
        [row.lang_pred == true_labels[row.doc_id] for row in held_out_rows]
    )
    assert accuracy > 0.97
    assert np.mean([row.score for row in held_out_rows]) == pytest.approx(
        accuracy, abs=0.04
    )


def test_handles_edge_cases_and_rare_language_with_small_sample(documents):
    rows = [
        (n, random_text(n, 30, ALPHABETS[lang]), lang)
        for n in range(400)
        for lang in ("xa", "xb")
    ]
    rows += [(n, random_text(n, 30, ALPHABETS["xc"]), "xc") for n in range(8)]
    rows += [
        (1, None, "silent"),
        (2, "12 !", "silent"),
        (3, "unlabelled", None),
        *[rows[0]] * 500,
    ]
    model = train_language_model(
        documents(*rows), TrainingConfig(sample_per_language=40)
    )
    assert model.languages == ("xa", "xb", "xc")
    mostly_xb = f"{random_text(1, 100, ALPHABETS['xa'])} {random_text(2, 100_000, ALPHABETS['xb'])}"
    test_rows = [
        (None, "где"),
        (1, None),
        (2, ""),
        (3, "4 + 2 😀"),
        (4, mostly_xb),
        *[(5, "stein")] * 2,
    ]
    predictions = collect_sorted(identify_language(documents(*test_rows), model))
    assert [row[1] for row in predictions] == [
        "xc",
        "und",
        "und",
        "und",
        "xb",
        "xa",
        "xa",
    ]
    assert all(
        score == 0 if lang == "und" else 1 / 3 < score <= 1
        for _, lang, score in predictions
    )


@pytest.mark.parametrize(("shards", "epochs"), [(1, 1), (3, 2)])
def test_idf_and_weights_match_dense_reference(documents, shards, epochs):
    hasher = CharNgramHasher(bits=10)
    ftrl = Ftrl()
    languages = sorted(ALPHABETS)
    train_df = documents(
        *(
            (n, random_text(n, 9, ALPHABETS[lang]), lang)
            for n in range(12)
            for lang in languages
        )
    )
    config = TrainingConfig(
        hasher, calibrate_on_one_in=99, shards=shards, epochs=epochs
    )
    model = train_language_model(train_df, config)

    shuffle_exprs = (
        f"xxhash64({epoch}, lang, xxhash64(text))" for epoch in range(epochs)
    )
    texts, labels, *keys_by_epoch = zip(
        *collect_sorted(train_df, "text", "lang", *shuffle_exprs)
    )
    counts = np.zeros((len(texts), 1024))
    for row, text in zip(counts, texts):
        np.put(row, *hasher.count(text))
    idf = 1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0)))
    vectors = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    def compute_weights(z, n):
        thresholded = np.sign(z) * np.maximum(abs(z) - ftrl.l1, 0)
        return -thresholded / ((ftrl.smoothing + np.sqrt(n)) / ftrl.rate + ftrl.l2)

    def train_shard(initial_state, shuffle_keys, shard):
        z, n = initial_state.copy()
        for row in (
            row
            for row in np.argsort(shuffle_keys)
            if shuffle_keys[row] % shards == shard
        ):
            vector = vectors[row]
            weights = compute_weights(z, n)
            error = softmax(vector @ weights) - (np.array(languages) == labels[row])
            gradient = np.outer(vector, error)
            z += (
                gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / ftrl.rate * weights
            )
            n += gradient**2
        return np.array([z, n]) * (
            (compute_weights(z, n) != 0) | initial_state.any(axis=0)
        )

    state = np.zeros((2, 1024, len(languages)))
    for shuffle_keys in keys_by_epoch:
        state = np.mean(
            [train_shard(state, shuffle_keys, shard) for shard in range(shards)], axis=0
        )
    assert model.idf == pytest.approx(idf)
    assert model.weights == pytest.approx(compute_weights(*state), abs=1e-4)


def test_learns_200_languages_without_dense_broadcast(spark, documents, monkeypatch):
    all_letters = "abcdefghijklmnopqrstuvwxyzабвгдежзиклмнопрстуф"
    alphabets = {
        f"x{n}": "".join(random.Random(n).sample(all_letters, 7)) for n in range(200)
    }
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def spy_broadcast(value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    rows = [
        (n, random_text(n, 30, alphabets[lang]), lang)
        for n in range(20)
        for lang in alphabets
    ]
    model = train_language_model(documents(*rows))
    dense_bytes = model.weights.nbytes
    test_df = documents(
        *((n, random_text(99, 30, alphabets[f"x{n}"])) for n in range(200))
    )
    predictions = collect_sorted(identify_language(test_df, model))
    assert sum(lang == f"x{n}" for n, lang, _ in predictions) >= 196
    assert max(broadcast_sizes) < dense_bytes / 5


def test_empty_training_set_predicts_undetermined(documents):
    model = train_language_model(documents())
    assert collect_sorted(identify_language(documents((1, "text")), model)) == [
        (1, "und", 0.0)
    ]
    assert not collect_sorted(identify_language(documents(), model))


def test_trains_on_single_labelled_row(documents):
    model = train_language_model(documents((1, "text", "xa")))
    assert collect_sorted(identify_language(documents((2, "other")), model)) == [
        (2, "xa", 1.0)
    ]


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(1)
    optimizer = Ftrl(l1=1.0)
    labels = rng.integers(2, size=600)
    examples = [
        (np.array([label, rng.integers(2, 200)]), np.ones(2), label) for label in labels
    ]
    state = np.zeros((2, 200, 2))
    optimizer.learn(*state, examples)
    weights = optimizer.weights(*state)
    assert (weights[:2].diagonal() > 1).all() and not weights[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, (5000, 3))
    labels = np.array([rng.choice(3, p=row) for row in softmax(logits)])
    losses = temperature_losses(3 * logits, labels)
    assert select_temperature(losses) == pytest.approx(3, rel=0.1)
    partial_losses = map(
        temperature_losses, np.split(3 * logits, 2), np.split(labels, 2)
    )
    assert (sum(partial_losses) == losses).all()
