"""Language identification using logistic regression on TF-IDF of hashed character n-grams.

Document frequencies are computed over all labeled documents. Weights are fitted on a bounded
sample: in each epoch, Spark runs FTRL (follow-the-regularized-leader) on several shards and
averages their updates. Part of the sample is held out for temperature calibration.

Only weights that have become nonzero under the L1 penalty are shuffled, collected and broadcast.
The accumulators of the other weights reset each epoch. Each task builds its own dense matrices,
using at most eight bytes per feature and language, or 256 MiB at the default limits.

Training reads ``text`` and ``lang``. Prediction reads ``doc_id`` and ``text``.

- Training skips rows with a null ``lang`` or no letters. Duplicate rows are sampled once.
- Texts that are null or have no letters are labeled ``und`` with score 0, as is every text if there
  was no training data. Long texts are not truncated. Ties are broken by language name.
- Every row gets its own prediction, even if its ``doc_id`` is null or duplicated.
- Empty input produces empty output. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tallystar.llm.ftrl import (
    Ftrl,
    SparseMatrices,
    select_temperature,
    softmax,
    temperature_losses,
)
from tallystar.llm.text import text_or_empty
from tallystar.llm.workers import (
    map_groups,
    map_partitions,
    map_texts,
    slice_by_text_size,
)
from tallystar.session import materialize

UNDETERMINED = "und"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes lowercase character n-grams of length 1 to ``longest`` into ``bits``-bit features."""

    longest: int = 3
    bits: int = 17

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature indices of a text and their counts."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        ngram_hashes = [code_points * _HASH_MULTIPLIER]
        for offset in range(1, self.longest):
            prefix_hashes = ngram_hashes[-1][:-1]
            ngram_hashes.append(
                (prefix_hashes ^ (prefix_hashes >> 15) ^ code_points[offset:])
                * _HASH_MULTIPLIER
            )
        return np.unique(
            np.concatenate(ngram_hashes) >> (32 - self.bits), return_counts=True
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. ``sample_per_language`` caps the distinct texts used to fit weights.

    ``most_languages`` limits the model size, and training fails if there are more labels. ``shards``
    is the minimum shard count, which is raised if shards would exceed ``examples_per_shard``.
    """

    grams: CharNgramHasher = CharNgramHasher()
    optimizer: Ftrl = Ftrl()
    sample_per_language: int = 2000
    most_languages: int = 256
    calibrate_on_one_in: int = 5
    shards: int = 4
    epochs: int = 3
    examples_per_shard: int = 20_000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Its size is bounded by the hash bits and language count, not corpus size."""

    languages: tuple[str, ...]
    grams: CharNgramHasher
    idf: np.ndarray
    sparse_weights: SparseMatrices
    temperature: float = 1.0

    @cached_property
    def weights(self) -> np.ndarray:
        """Dense weight matrix of shape (features, languages), built lazily on first access."""
        return self.sparse_weights.dense()

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return feature indices and their L2-normalized TF-IDF values, using sublinear TF."""
        features, counts = self.grams.count(text)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(features)
        return features, values / np.sqrt(values @ values)

    def logits(self, text: str) -> np.ndarray:
        """Return the temperature-scaled logit for each language."""
        features, values = self.vector(text)
        return (values @ self.weights.take(features, axis=0)).astype(
            float
        ) / self.temperature


def train_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``."""
    labeled_df = documents.filter(isnotnull("lang") & _has_letter()).select(
        "lang", "text"
    )
    lang_counts_df = labeled_df.groupBy("lang").agg(
        F.count("*"), approx_count_distinct("text")
    )
    lang_counts = lang_counts_df.take(config.most_languages + 1)
    if len(lang_counts) > config.most_languages:
        raise ValueError(
            f"there are more than {config.most_languages} different labels"
        )
    languages = tuple(sorted(lang for lang, _, _ in lang_counts))
    idf = _compute_idf(
        labeled_df, sum(num_rows for _, num_rows, _ in lang_counts), config.grams
    )
    initial_weights = SparseMatrices(
        (len(idf), len(languages)), np.zeros(0, np.int64), np.zeros(0, np.float32)
    )
    model = LanguageModel(languages, config.grams, idf, initial_weights)
    if not languages:
        return model
    sample_df = _sample_per_language(
        labeled_df, {lang: num_texts for lang, _, num_texts in lang_counts}, config
    )
    is_holdout = col("rank") % config.calibrate_on_one_in == 0
    model = replace(
        model, sparse_weights=_fit(sample_df.filter(~is_holdout), model, config)
    )
    return replace(model, temperature=_calibrate(sample_df.filter(is_holdout), model))


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language (``lang_pred``) and its probability (``score``)."""
    texts_df = documents.select(
        col("doc_id").cast("long"), when(_has_letter(), text_or_empty()).alias("text")
    )
    # Copy the model to avoid broadcasting dense weights cached by an earlier access.
    predict_fn = partial(
        _predict, documents.sparkSession.sparkContext.broadcast(replace(model))
    )
    return map_texts(
        texts_df, predict_fn, "doc_id long, lang_pred string, score double"
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


@contextmanager
def _managed_broadcast[Value](
    frame: DataFrame, value: Value
) -> Iterator[Broadcast[Value]]:
    broadcast_var = frame.sparkSession.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def _compute_idf(
    labeled_df: DataFrame, num_documents: int, grams: CharNgramHasher
) -> np.ndarray:
    count_fn = partial(_count_document_frequencies, grams)
    partial_counts_df = map_partitions(
        labeled_df.select("text"), count_fn, "feature long, documents long"
    )
    totals = partial_counts_df.groupBy("feature").sum("documents").toArrow()
    doc_freqs = np.zeros(1 << grams.bits)
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    return (1 + np.log((1 + num_documents) / (1 + doc_freqs))).astype(np.float32)


def _sample_per_language(
    labeled_df: DataFrame, distinct_counts: dict[str, int], config: TrainingConfig
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language, prefiltering before ranking."""
    sample_size = config.sample_per_language
    oversample_fractions = [
        1.5 * sample_size / count for count in distinct_counts.values()
    ]
    fraction_by_lang = map_from_arrays(
        lit(list(distinct_counts)), lit(oversample_fractions)
    )
    lang_window = Window.partitionBy("lang").orderBy("lot")
    return materialize(
        labeled_df.withColumn("lot", xxhash64("text"))
        .filter(col("lot") / 2.0**64 + 0.5 <= fraction_by_lang[col("lang")])
        .dropDuplicates(["lang", "lot"])
        .withColumn("rank", row_number().over(lang_window))
        .filter(col("rank") <= sample_size)
    )


def _fit(
    examples: DataFrame, model: LanguageModel, config: TrainingConfig
) -> SparseMatrices:
    num_shards = max(
        config.shards, math.ceil(examples.count() / config.examples_per_shard)
    )
    state = replace(model.sparse_weights, values=np.zeros((2, 0), np.float32))
    for epoch in range(config.epochs):
        sort_key = xxhash64(lit(epoch), "lang", "lot")
        sharded_df = examples.withColumns(
            {"order": sort_key, "shard": pmod(sort_key, lit(num_shards))}
        )
        with _managed_broadcast(examples, (model, state)) as broadcast_state:
            train_fn = partial(_train_shard, config.optimizer, broadcast_state)
            updates_df = map_groups(
                sharded_df, ["shard"], train_fn, "cell long, pull float, squares float"
            )
            mean_exprs = (
                (F.sum(name) / num_shards).cast("float") for name in ("pull", "squares")
            )
            state = _apply_updates(
                state, updates_df.groupBy("cell").agg(*mean_exprs).toArrow()
            )
    weights = config.optimizer.weights(*state.values)
    return replace(state, cells=state.cells[weights != 0], values=weights[weights != 0])


def _apply_updates(state: SparseMatrices, updates: pa.Table) -> SparseMatrices:
    updated_cells, *deltas = (column.to_numpy() for column in updates.columns)
    cells = np.union1d(state.cells, updated_cells)
    values = np.zeros((2, len(cells)), np.float32)
    values[:, np.searchsorted(cells, state.cells)] = state.values
    values[:, np.searchsorted(cells, updated_cells)] += deltas
    return replace(state, cells=cells, values=values)


def _calibrate(examples: DataFrame, model: LanguageModel) -> float:
    with _managed_broadcast(examples, model) as broadcast_model:
        losses_df = map_texts(
            examples, partial(_compute_losses, broadcast_model), "place long, loss long"
        )
        totals = sorted(losses_df.groupBy("place").sum("loss").collect())
    return select_temperature(np.array([loss for _, loss in totals]))


def _count_document_frequencies(
    grams: CharNgramHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(1 << grams.bits, np.int64)
    for batch in slice_by_text_size(batches):
        for text in batch["text"].to_pylist():
            doc_freqs[grams.count(text)[0]] += 1
    features = np.flatnonzero(doc_freqs)
    yield pa.record_batch({"feature": features, "documents": doc_freqs[features]})


def _train_shard(optimizer: Ftrl, shared: Broadcast, examples: pa.Table) -> pa.Table:
    """Train on one shard and return its accumulator deltas.

    Only previously tracked cells that changed and new cells with a nonzero weight are returned.
    """
    model, initial_state = shared.value
    state = initial_state.dense()
    batches = slice_by_text_size(examples.sort_by("order").to_batches())
    rows = (row for batch in batches for row in batch.to_pylist())
    optimizer.learn(
        *state,
        (
            (*model.vector(row["text"]), model.languages.index(row["lang"]))
            for row in rows
        ),
    )
    flat_state = state.reshape(2, -1)
    is_active = (flat_state[0] > optimizer.l1) | (flat_state[0] < -optimizer.l1)
    flat_state[:, initial_state.cells] -= initial_state.values
    is_active[initial_state.cells] = flat_state[:, initial_state.cells].any(axis=0)
    cells = np.flatnonzero(is_active)
    return pa.table(
        {"cell": cells, "pull": flat_state[0, cells], "squares": flat_state[1, cells]}
    )


def _compute_losses(
    shared: Broadcast[LanguageModel], batch: pa.RecordBatch
) -> pa.RecordBatch:
    model = shared.value
    logits = np.array(list(map(model.logits, batch["text"].to_pylist())))
    labels = np.array(list(map(model.languages.index, batch["lang"].to_pylist())))
    losses = temperature_losses(logits, labels)
    return pa.record_batch({"place": np.arange(len(losses)), "loss": losses})


def _predict(shared: Broadcast[LanguageModel], batch: pa.RecordBatch) -> pa.RecordBatch:
    model = shared.value

    def predict_language(text: str | None) -> tuple[str, float]:
        if text is None or not model.languages:
            return UNDETERMINED, 0.0
        probabilities = softmax(model.logits(text))
        return model.languages[probabilities.argmax()], probabilities.max()

    languages, scores = zip(*map(predict_language, batch["text"].to_pylist()))
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
    )
