"""Chat formatting: deduplicate cumulative conversation snapshots and apply a chat template.

Chat services often log the whole conversation again after each exchange, so training on the raw
log would overrepresent the opening turns. Uses only built-in Spark functions.

Input turns have ``conv_id``, ``turn`` (a sequence number), ``role`` and ``text``. Edge cases:

- Rows with a null ``conv_id`` are dropped.
- A null ``turn`` sorts first, a null ``role`` becomes ``unknown`` and a null ``text`` is empty.
- Duplicate rows count once. Distinct rows with the same turn number are all kept, in a
  deterministic order.
- Text is never truncated. Empty input produces empty output. Other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnotnull,
    lag,
    length,
    lit,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallystar.llm.text import row_digest, text_or_empty
from tallystar.operators.frames import fits_broadcast, summarize
from tallystar.operators.skew import with_prefix_sums
from tallystar.session import materialize

# Prefix sums are computed in blocks of this many turn numbers. The value does not affect results.
TURNS_PER_BLOCK = 4096
_TURN_ORDER = ("turn", "digest")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def defused(self, content: Column) -> Column:
        """Escape template markers in logged content, so that it cannot inject a turn boundary."""
        for marker in filter(None, (self.opening, self.closing)):
            content = replace(content, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return content


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    exchanges_per_part: int | None = None,
) -> DataFrame:
    """Render each conversation that is not a prefix of a longer one.

    Conversations are compared by their sequence of roles and texts, regardless of turn numbers.
    Among duplicates, the smallest ``conv_id`` is kept and ``copies`` holds their count. Returns
    ``conv_id``, ``part``, ``n_turns``, ``copies``, ``text`` and ``loss_spans``: the code point
    ranges (end exclusive) written by trained roles, including the closing marker.

    Each conversation produces one row, unless ``exchanges_per_part`` is set to split it after that
    many exchanges, so that no task has to hold a very long conversation in full. An exchange spans
    a prompt and the trained turns that answer it, and is never split.
    """
    cleaned_df = _clean_turns(turns_df)
    is_trained = col("role").isin(*template.trained_roles)
    increments_df = _compute_hash_increments(
        _with_digest(cleaned_df).withColumn("trained", is_trained)
    )
    maximal_df = _drop_prefix_conversations(increments_df)
    if exchanges_per_part:
        splits_df = materialize(_find_split_points(increments_df, exchanges_per_part))
        parts_df = splits_df.selectExpr(
            "conv_id", "explode(sequence(first, first + size(cuts))) AS part"
        )
        maximal_df = maximal_df.join(parts_df.distinct(), "conv_id", "left").fillna(
            0, "part"
        )
        cleaned_df = _assign_parts(cleaned_df, splits_df)
    else:
        maximal_df, cleaned_df = (
            df.withColumn("part", expr("0L")) for df in (maximal_df, cleaned_df)
        )
    retained_df = cleaned_df.join(materialize(maximal_df), ["conv_id", "part"])
    return _render(_with_digest(retained_df), template)


def _clean_turns(turns_df: DataFrame) -> DataFrame:
    return turns_df.filter(isnotnull("conv_id")).select(
        "conv_id",
        expr(f"greatest(turn, 0) DIV {TURNS_PER_BLOCK}").alias("block"),
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    )


def _with_digest(turns_df: DataFrame) -> DataFrame:
    return turns_df.withColumn("digest", row_digest(struct("role", "text")))


def _compute_hash_increments(cleaned_df: DataFrame) -> DataFrame:
    """Compute each turn's increment to the two 64-bit halves of its conversation's rolling hash.

    Each increment hashes the turn with its position, so the sum identifies an ordered sequence of
    turns and can still be computed block by block.
    """
    digests_df = materialize(
        cleaned_df.select("conv_id", "block", *_TURN_ORDER, "trained").distinct()
    )
    positioned_df = with_prefix_sums(
        digests_df, ["conv_id"], _TURN_ORDER, position=lit(1)
    )
    hash_columns = {
        half: xxhash64(lit(half), "position", "digest").cast("decimal(28, 0)")
        for half in ("high", "low")
    }
    return materialize(positioned_df.withColumns(hash_columns))


def _drop_prefix_conversations(increments_df: DataFrame) -> DataFrame:
    """Deduplicate conversations by final hash and drop those that are a prefix of another."""
    rolling_df = with_prefix_sums(
        increments_df,
        ["conv_id"],
        _TURN_ORDER,
        high_before=col("high"),
        low_before=col("low"),
    )
    prefix_hashes_df = rolling_df.selectExpr(
        "high_before AS high", "low_before AS low"
    ).distinct()
    return (
        increments_df.groupBy("conv_id")
        .agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
        .groupBy("high", "low")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("copies"))
        .join(prefix_hashes_df, ["high", "low"], "left_anti")
        .select("conv_id", "copies")
    )


def _find_split_points(increments_df: DataFrame, exchanges_per_part: int) -> DataFrame:
    """Return the split points for each block of a long conversation.

    ``first`` is the block's initial part number and ``cuts`` lists the turns that start a new part.
    """
    long_ids_df = increments_df.filter(
        col("position") == 2 * exchanges_per_part - 1
    ).select("conv_id")
    turns_df = materialize(increments_df.join(long_ids_df, "conv_id", "left_semi"))
    previous_df = turns_df.selectExpr(
        "conv_id", "position + 1 AS position", "trained AS answered"
    )
    starts_exchange = "IF(answered AND NOT trained, 1, 0)"
    flagged_df = turns_df.join(previous_df, ["conv_id", "position"], "left")
    counted_df = with_prefix_sums(
        flagged_df, ["conv_id"], _TURN_ORDER, earlier=expr(starts_exchange)
    )
    is_split_point = (
        f"{starts_exchange} = 1 AND (earlier + 1) % {exchanges_per_part} = 0"
    )
    return summarize(
        counted_df,
        ["conv_id", "block"],
        first=f"min(earlier) DIV {exchanges_per_part}",
        cuts=f"collect_list(struct(turn, digest)) FILTER (WHERE {is_split_point})",
    )


def _assign_parts(turns_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    (entry_count,) = splits_df.selectExpr("nvl(sum(1 + size(cuts)), 0)").first()
    lookup_df = (
        broadcast(splits_df) if fits_broadcast(splits_df, entry_count) else splits_df
    )
    part_offset = "size(filter(cuts, cut -> cut <= struct(turn, digest)))"
    joined_df = _with_digest(turns_df.join(lookup_df, ["conv_id", "block"], "left"))
    return joined_df.selectExpr(
        *turns_df.columns, f"nvl(first + {part_offset}, 0) AS part"
    )


def _render(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    turn_window = Window.partitionBy("conv_id", "part").orderBy(*_TURN_ORDER)
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_key = struct(*_TURN_ORDER)
    header = concat(lit(template.opening), template.defused(col("role")), lit("\n"))
    rendered_df = (
        turns_df.withColumn(
            "repeated", turn_key.eqNullSafe(lag(turn_key).over(turn_window))
        )
        .filter("NOT repeated")
        .withColumn(
            "body", concat(template.defused(col("text")), lit(template.closing))
        )
        .withColumn("rendered", concat(header, "body", lit("\n")))
        .withColumn("end", F.sum(length("rendered")).over(cumulative_window) - 1)
    )
    span = struct((col("end") - length("body")).alias("start"), "end")
    is_trained = col("role").isin(*template.trained_roles)
    rendered_turns = sort_array(collect_list(struct("end", "rendered")))["rendered"]
    return rendered_df.groupBy("conv_id", "part").agg(
        count("*").alias("n_turns"),
        F.max("copies").alias("copies"),
        array_join(rendered_turns, "").alias("text"),
        sort_array(collect_list(when(is_trained, span))).alias("loss_spans"),
    )
