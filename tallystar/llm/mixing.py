"""Mix sources to target weights along a curriculum, using only built-in Spark functions.

Training time runs from 0 to 1. A source's ``schedule`` lists its weight at evenly spaced times,
with linear interpolation between them. Its integral is the source's overall weight, which
determines the source's target. The integral up to a given time determines how much of the target
should be sampled by then, and its inverse gives each document its position in training.

Documents have ``doc_id``, ``text`` and ``source``, and their size is their word count.

- A null ``source`` is treated as a separate source. A null ``doc_id`` is passed through.
- A null or wordless text has size 0 and is never sampled. Long texts are never split or truncated.
- Duplicate rows are separate documents. Sampling uses a hash of the row, so it is deterministic.
- A source without a schedule is not sampled. Null and negative weights are treated as 0.
- Empty input produces no rows. Other columns do not affect sampling.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    count,
    element_at,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallystar.llm.text import row_digest, text_or_empty, bind_once, split_words
from tallystar.operators.skew import assign_range_blocks, salted_join, with_prefix_sums
from tallystar.session import materialize

ScheduleAssigner = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Curriculum:
    """Settings to sample ``budget`` times the corpus size, with at most ``max_epochs`` per source.

    ``schedules`` adds the ``schedule`` column to a DataFrame with one row per ``source``.
    """

    schedules: ScheduleAssigner
    budget: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


def schedules_from_table(table: DataFrame) -> ScheduleAssigner:
    """Look up schedules in a table with one row of ``source`` and ``schedule`` per source."""
    lookup = table.selectExpr(
        "source AS listed", "CAST(schedule AS array<double>) AS schedule"
    )
    return lambda sources: sources.join(lookup, expr("source <=> listed"), "left").drop(
        "listed"
    )


def round_robin_schedules(*schedules: Sequence[float]) -> ScheduleAssigner:
    """Assign schedules round-robin to the sources, sorted by code point with null last."""

    def assign_schedules(sources: DataFrame) -> DataFrame:
        choices = array(
            *(lit([float(weight) for weight in schedule]) for schedule in schedules)
        )
        order_by = ("unnamed", "source")
        blocks = assign_range_blocks(
            sources.withColumn("unnamed", isnull("source")), *order_by
        )
        ranked = with_prefix_sums(blocks, [], order_by, rank=lit(1))
        schedule_index = (col("rank") % len(schedules)).cast("int")
        return ranked.select(
            *sources.columns, choices[schedule_index].alias("schedule")
        )

    return assign_schedules


def plan_mix(documents: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return one row per document, sorted by first training position, with unsampled ones last.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (per source), ``taken`` (words
    sampled, including repeats), ``source`` and ``positions`` (the training time of each sample).
    A source's sampled word count differs from its target by at most half a document.
    """
    plan = _build_plan(documents, curriculum).drop("row_key")
    return plan.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def mix_documents(documents: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return the documents with all columns, once per sample, range-sorted into training order."""
    samples = _build_plan(documents, curriculum).select(
        "row_key", explode("positions").alias("position")
    )
    is_first_occurrence = (
        row_number().over(Window.partitionBy("row_key").orderBy("row_key")) == 1
    )
    deduplicated = (
        documents.select(struct("*").alias("row"))
        .withColumn("row_key", row_digest(col("row")))
        .withColumn("first", is_first_occurrence)
        .filter("first")
    )
    return (
        deduplicated.join(samples, "row_key")
        .orderBy("position", "row.doc_id", "row_key")
        .select("row.*")
    )


def _build_plan(documents: DataFrame, curriculum: Curriculum) -> DataFrame:
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    doc_sizes = materialize(
        documents.select(
            "doc_id",
            "source",
            size(split_words(text_or_empty())).cast("long").alias("size"),
            xxhash64(lit(curriculum.seed), "doc_id", "text").alias("lot"),
            row_digest(struct("*")).alias("row_key"),
        )
    )
    # The hash is uniform, so its high bits split even the largest source into even, ordered blocks.
    blocks = doc_sizes.withColumn(
        "block", shiftright("lot", 62 - num_partitions.bit_length())
    )
    doc_offsets = with_prefix_sums(
        blocks, ["source"], ["lot", "row_key"], before=col("size")
    )
    sources = _allocate_budget(doc_sizes, curriculum).withColumn(
        "source", struct("source")
    )
    joined = salted_join(
        doc_offsets.withColumn("source", struct("source")),
        sources,
        "source",
        "lot",
        counts=sources,
    )
    return joined.withColumn("positions", _sample_positions(curriculum)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        "source.source",
        "positions",
        "row_key",
    )


def _allocate_budget(doc_sizes: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess of capped sources (water-filling).

    Each source gets the minimum of its cap and a common level times its weight. Sources saturate in
    order of cap divided by weight. Assuming that only the sources before a given one are saturated
    never overestimates the level, and is exact for one source, so the level is the largest estimate.
    """
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("count")
    )
    sources = materialize(
        curriculum.schedules(totals)
        .withColumn("schedule", _pad_schedule(col("schedule")))
        .withColumn("areas", _cumulative_areas(col("schedule")))
        .withColumn("weight", element_at("areas", -1))
        .withColumn("most", col("source_size") * float(curriculum.max_epochs))
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    weighted = sources.filter("weight > 0").selectExpr("*", "most / weight AS full_at")
    order_by = ("full_at", "source")
    cumulative = with_prefix_sums(
        assign_range_blocks(weighted, *order_by),
        [],
        order_by,
        spent=col("most"),
        gone=col("weight"),
    )
    remaining_budget = curriculum.budget * (total_size or 0) - col("spent")
    (level,) = cumulative.agg(
        F.max(try_divide(remaining_budget, (total_weight or 0.0) - col("gone")))
    ).first()
    return sources.withColumn("target", least("most", col("weight") * (level or 0.0)))


def _pad_schedule(schedule: Column) -> Column:
    constant = array_repeat(get(schedule, 0), 2)
    weights = when(size(schedule) > 1, schedule).otherwise(constant)
    return transform(weights, lambda weight: greatest(weight, lit(0.0)))


def _cumulative_areas(schedule: Column) -> Column:
    """Return the cumulative integral of a schedule at each of its points."""

    def integrate_to(weight: Column, index: Column) -> Column:
        prefix_sum = aggregate(
            F.slice(schedule, 1, index), lit(0.0), lambda acc, x: acc + x
        )
        return (prefix_sum + (weight - schedule[0]) / 2) / (size(schedule) - 1)

    return transform(schedule, integrate_to)


def _sample_positions(curriculum: Curriculum) -> Column:
    """Return the document's training position for each epoch in which it is sampled.

    A document is sampled when its source's cumulative demand reaches the document's midpoint.
    """
    midpoint = col("before") + col("size") / 2
    epochs = sequence(lit(0), lit(max(math.ceil(curriculum.max_epochs) - 1, 0)))
    offsets = transform(epochs, lambda epoch: epoch * col("source_size") + midpoint)
    sampled_offsets = F.filter(
        offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    return transform(
        sampled_offsets,
        lambda offset: _invert_cumulative_area(offset / col("target") * col("weight")),
    )


def _invert_cumulative_area(area: Column) -> Column:
    """Find when the schedule's integral reaches ``area`` by solving a quadratic in one segment."""
    schedule = col("schedule")
    areas = col("areas")
    num_segments = size(schedule) - 1

    def solve(segment: Column) -> Column:
        start = schedule[segment]
        slope = schedule[segment + 1] - schedule[segment]
        remaining_area = (area - areas[segment]) * num_segments
        root = sqrt(greatest(start * start + 2 * slope * remaining_area, lit(0.0)))
        return (
            segment + least(try_divide(2 * remaining_area, start + root), lit(1.0))
        ) / num_segments

    num_points_below = size(
        F.filter(areas, lambda cumulative_area: cumulative_area < area)
    )
    return bind_once(least(num_points_below, num_segments) - 1, solve)
