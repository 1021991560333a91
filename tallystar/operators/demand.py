"""Compute key demand: the distinct join keys in each lane, with their min and max timestamps.

This requires a scan of the fact table. If scratch storage is available, several joins can share
one scan. The result is written partitioned by join, so each join reads only its own partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallystar.operators.frames import summarize
from tallystar.operators.lanes import LANE
from tallystar.operators.slices import SLICE, TimeSlices

# With fewer joins, writing and reading back the result can cost as much as the scans it saves.
MIN_JOINS_FOR_SHARED_SCAN = 3


@dataclass(frozen=True)
class JoinProbe:
    """Probe side of a join: fact rows that satisfy ``keyed`` look up ``keys`` as of ``at``."""

    keys: list[str]
    keyed: str
    at: str
    slices: TimeSlices | None = None

    def added_to(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a struct column of the join keys and lookup time, null if the row cannot match."""
        sliced_df = self.slices.place(df, self.keys, self.at) if self.slices else df
        keys = [*reversed(self.keys), SLICE if self.slices else "0L"]
        key_fields = ", ".join(
            f"{key} AS _asked_{index}" for index, key in enumerate(keys)
        )
        probe_expr = f"IF({self.keyed}, struct({key_fields}, {self.at} AS _at), NULL)"
        return sliced_df.withColumn(output_col, expr(probe_expr)).drop(SLICE)


def compute_key_demands(
    lanes: DataFrame,
    probes: Mapping[str, JoinProbe],
    new_scratch_dir: Callable[[], str] | None = None,
) -> dict[str, DataFrame]:
    """Return the key demand for each join, keyed by join name.

    ``lanes`` is the fact DataFrame after lane assignment and before the shuffle.
    ``new_scratch_dir`` returns a new directory, which must exist until the joins have run.
    """
    # Timestamps truncated to milliseconds could fall before the version they should match.
    timestamp_type = lanes.sparkSession.conf.get(
        "spark.sql.parquet.outputTimestampType"
    )
    is_lossless = timestamp_type.upper() != "TIMESTAMP_MILLIS"
    probes_by_dtypes, demands = defaultdict(dict), {}
    for name, probe in probes.items():
        dtypes = tuple(
            dtype for _, dtype in lanes.selectExpr(*probe.keys, probe.at).dtypes
        )
        probes_by_dtypes[dtypes][name] = probe
    for group in probes_by_dtypes.values():
        if new_scratch_dir and is_lossless and len(group) >= MIN_JOINS_FOR_SHARED_SCAN:
            demands |= _demands_from_shared_scan(lanes, group, new_scratch_dir())
        else:
            demands |= {
                name: _demand_from_separate_scan(lanes, probe)
                for name, probe in group.items()
            }
    return demands


def _demand_from_separate_scan(lanes: DataFrame, probe: JoinProbe) -> DataFrame:
    return _aggregate_time_ranges(
        probe.added_to(lanes, "_ask").filter(probe.keyed).select(LANE, "_ask.*")
    )


def _demands_from_shared_scan(
    lanes: DataFrame, probes: Mapping[str, JoinProbe], scratch_dir: str
) -> dict[str, DataFrame]:
    probe_cols = [f"_ask_{index}" for index in range(len(probes))]
    for probe_col, probe in zip(probe_cols, probes.values(), strict=True):
        lanes = probe.added_to(lanes, probe_col)
    keys_df = lanes.selectExpr(
        LANE, f"posexplode(array({', '.join(probe_cols)})) AS (_join, _ask)"
    )
    ranges_df = _aggregate_time_ranges(
        keys_df.filter("_ask IS NOT NULL").select("_join", LANE, "_ask.*")
    )
    ranges_df.write.partitionBy("_join").mode("append").parquet(scratch_dir)
    staged_df = lanes.sparkSession.read.schema(ranges_df.schema).parquet(scratch_dir)
    return {
        name: staged_df.filter(f"_join = {i}").drop("_join")
        for i, name in enumerate(probes)
    }


def _aggregate_time_ranges(keys_df: DataFrame) -> DataFrame:
    group_cols = (name for name in keys_df.columns if name != "_at")
    return summarize(keys_df, group_cols, _first="min(_at)", _last="max(_at)")
