"""Tests for exact percentile and spike detection edge cases that report test data may not cover."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallystar.operators.percentiles import exact_percentiles
from tallystar.operators.spikes import SpikeRule, detect_daily_spikes
from tests.comparing import sort_rows, collect_sorted


@pytest.mark.parametrize("percent", [1, 95, 100])
def test_exact_percentiles_match_nearest_rank_per_group(frame, percent):
    rng = random.Random(percent)
    groups = {
        None: [rng.uniform(-3, 3) for _ in range(500)],
        "twenty": [i / 100 for i in range(20)],
        "tied": rng.choices([0.1, 0.3, 0.30000000000000004], k=101),
        "extreme": [-math.inf, 1e300, math.inf],
        "lone": [7.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ]
    df = frame("name string, value double", *rows, ("blank", None))
    result_df = exact_percentiles(df, ["name"], percent, 0.1, up="value", down="-value")

    def nearest_rank(values) -> float:
        return sorted(values)[-(-percent * len(values) // 100) - 1]

    expected = (
        (n, len(vs), nearest_rank(vs), nearest_rank([-v for v in vs]))
        for n, vs in groups.items()
    )
    assert collect_sorted(result_df) == sort_rows(expected)


@pytest.mark.parametrize("days", [3, 4])
def test_spike_must_strictly_exceed_both_thresholds(frame, days):
    epsilon = Decimal("1e-12")
    start_date = date(2026, 5, 1)
    # Within the lookback window, these amounts have a median of 20 and a spread of 20.
    volatile_amounts = [20, 0, 20, 40] if days == 3 else [0, 0, 40, 40]
    series = {
        "at the floor": [None] * 4 + [5],
        "over the floor": [None] * 4 + [5 + epsilon],
        "at the spread": [*volatile_amounts, 120],
        "over the spread": [*volatile_amounts, 120 + epsilon],
    }
    rows = [
        (name, start_date + timedelta(days=offset), "part", Decimal(amount))
        for name, amounts in series.items()
        for offset, amount in enumerate(amounts)
        if amount
    ]
    df = frame("name string, day date, part string, amount decimal(38,12)", *rows)
    spikes_df = detect_daily_spikes(
        df, ["name"], "day", "part", "amount", SpikeRule(days, 5, 5)
    )
    assert collect_sorted(
        spikes_df.filter("day = '2026-05-05'"), "name", "baseline", "spread"
    ) == [
        ("over the floor", 0, 0),
        ("over the spread", 20, 20),
    ]
