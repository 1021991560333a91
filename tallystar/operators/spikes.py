"""Detection of daily spikes above a rolling baseline, with the top contributor to each spike."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from tallystar.operators.frames import summarize


@dataclass(frozen=True)
class SpikeRule:
    """Thresholds for spike detection.

    A spike exceeds the median of the preceding ``days`` by more than both ``floor`` and ``factor``
    times the spread. The spread is the median absolute deviation (MAD), so an earlier spike does
    not mask a later one.
    """

    days: int = 28
    factor: Decimal | int = 5
    floor: Decimal | int = 5


def detect_daily_spikes(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    part: str,
    amount: str,
    rule: SpikeRule,
) -> DataFrame:
    """Return the ``keys``, ``day``, ``total``, ``baseline`` and ``spread`` of each spike.

    ``leading_part`` is the ``part`` that most exceeds its own trailing mean on that day, and
    ``leading_excess`` is the difference. Ties go to the smallest ``part``. Null amounts and missing
    days count as 0. Medians and means are scaled to avoid division, so comparisons are exact.
    Window partitions have one row per day, which bounds their size.
    """

    def over_trailing_window(aggregate: str, *partition_cols: str) -> str:
        window_frame = f"ORDER BY unix_date({day}) RANGE BETWEEN {rule.days} PRECEDING AND 1 PRECEDING"
        return f"{aggregate} OVER (PARTITION BY {', '.join(partition_cols)} {window_frame})"

    def median_x2_expr(array_col: str) -> str:
        return " + ".join(
            f"sort_array({array_col})[{(rule.days - n) // 2}]" for n in (1, 0)
        )

    decimal_total = "CAST(total AS DECIMAL(26, 12))"
    part_totals_df = summarize(
        df, [*keys, day, part], total=f"nvl(sum({amount}), 0)"
    ).selectExpr(
        "*",
        f"{rule.days} * {decimal_total} - nvl({over_trailing_window(f'sum({decimal_total})', *keys, part)}, 0) AS excess",
    )
    top_contributor = f"min(struct(-excess AS lack, {part} AS part))"
    daily_stats_df = (
        summarize(
            part_totals_df, [*keys, day], total="sum(total)", leader=top_contributor
        )
        .selectExpr(
            "*",
            f"{over_trailing_window(f'collect_list({decimal_total})', *keys)} AS seen",
        )
        .selectExpr(
            "*", f"concat(seen, array_repeat(0BD, {rule.days} - size(seen))) AS recent"
        )
        .selectExpr("*", f"{median_x2_expr('recent')} AS level_x2")
        .selectExpr(
            "*", "transform(recent, past -> abs(2 * past - level_x2)) AS distances"
        )
        .selectExpr("*", f"{median_x2_expr('distances')} AS spread_x4")
    )
    threshold_x4 = f"greatest(4 * {rule.floor}, {rule.factor} * spread_x4)"
    return daily_stats_df.filter(
        f"4 * {decimal_total} - 2 * level_x2 > {threshold_x4}"
    ).selectExpr(
        *keys,
        day,
        "total",
        "double(level_x2) / 2 AS baseline",
        "double(spread_x4) / 4 AS spread",
        "leader.part AS leading_part",
        f"double(-leader.lack) / {rule.days} AS leading_excess",
    )
