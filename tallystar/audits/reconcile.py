"""Find the fact rows that a model's joins dropped or duplicated, even when row counts match.

Rows are first compared by checksum in 64 hash buckets per day, which needs very little shuffle.
Only the mismatched buckets are read again and compared row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnull

from tallystar.functions.calendar import TimeWindow, utc_day
from tallystar.functions.checksums import checksum, to_hashable, row_hash
from tallystar.functions.names import quoted, text
from tallystar.operators.frames import stack, summarize
from tallystar.plans.model import Model
from tallystar.session import materialize, run_concurrently
from tallystar.sources.tables import Tables

# One bucket per bit of a long, so a day's mismatched buckets fit in a single bitmask.
BUCKETS = 64

JoinedRows = Callable[[Model, Tables, TimeWindow | None], DataFrame]


@dataclass(frozen=True)
class Reconciliation:
    """Reconciliation result. Both DataFrames have ``base_rows`` and ``joined_rows`` counts.

    ``days`` has one row per ``activity_date``. ``differences`` has one row per identity whose
    counts differ, with its date and an ``identity`` struct of the identity columns.
    """

    days: DataFrame
    differences: DataFrame


def reconcile_rows(
    fact: DataFrame,
    joined: DataFrame,
    identity_columns: Sequence[str],
    time_column: str,
) -> Reconciliation:
    """Compare two DataFrames as multisets of ``identity_columns``, per UTC day of ``time_column``.

    The comparison is null-safe, and rows with a null time get a null date. Duplicates that occur
    equally often on both sides are not reported.
    """
    identity_fields = ", ".join(
        f"{to_hashable(fact, name)} AS {quoted(name)}" for name in identity_columns
    )
    combined = stack(
        df.selectExpr(
            f"{utc_day(time_column)} AS activity_date",
            f"struct({identity_fields}) AS identity",
            f"{row_hash(df, identity_columns)} AS hash",
            f"{is_base} AS is_base",
        )
        for df, is_base in ((fact, True), (joined, False))
    ).withColumn("bucket", expr(f"CAST(pmod(hash, {BUCKETS}) AS INT)"))
    count_exprs = {
        "base_rows": "count_if(is_base)",
        "joined_rows": "count_if(NOT is_base)",
    }
    checksum_differs = (
        f"{checksum('IF(is_base, hash, 0)')} <> {checksum('IF(is_base, 0, hash)')}"
    )
    daily_counts = materialize(
        summarize(
            summarize(
                combined,
                ["activity_date", "bucket"],
                **count_exprs,
                differs=checksum_differs,
            ),
            ["activity_date"],
            **{name: f"sum({name})" for name in count_exprs},
            doubtful="bit_or(IF(differs, shiftleft(1L, bucket), 0L))",
        )
    )
    identity_counts = summarize(
        _filter_mismatch_candidates(combined, daily_counts),
        ["activity_date", "identity"],
        **count_exprs,
    )
    return Reconciliation(
        daily_counts.drop("doubtful"),
        identity_counts.filter("base_rows <> joined_rows"),
    )


def reconcile_models(
    tables: Tables,
    models: Sequence[Model],
    output_dir: str,
    window: TimeWindow | None = None,
    get_joined_rows: JoinedRows = Model.fully_joined,
    max_workers: int = 8,
) -> DataFrame:
    """Count rows before and after the joins, plus lost and surplus rows, per model and day.

    Mismatched identities are written with both counts to a new table at ``<output_dir>/<model>``.
    Pass ``get_joined_rows`` to check something other than the join output, such as a stored copy.
    """

    def reconcile_model(model: Model) -> DataFrame:
        fact = model.fact(tables, window)
        path = f"{output_dir}/{model.name}"
        result = reconcile_rows(
            fact,
            get_joined_rows(model, tables, window),
            model.identity(fact),
            model.time,
        )
        result.differences.write.parquet(path)
        differences = tables.spark.read.schema(result.differences.schema).parquet(path)
        count_deltas = differences.selectExpr(
            "activity_date", "joined_rows - base_rows AS excess"
        )
        return summarize(
            stack([result.days, count_deltas]),
            [f"{text(model.name)} AS model", "activity_date"],
            base_rows="sum(base_rows)",
            joined_rows="sum(joined_rows)",
            lost_rows="sum(greatest(-excess, 0))",
            surplus_rows="sum(greatest(excess, 0))",
            passed="count(excess) = 0",
        )

    return stack(run_concurrently(tables.spark, reconcile_model, models, max_workers))


def _filter_mismatch_candidates(df: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Return the rows in buckets whose checksums differ.

    The collect is safe at any data volume because it returns at most one row per calendar day.
    """
    mismatched_days = daily_counts.filter("doubtful <> 0").selectExpr(
        "activity_date AS day", "doubtful"
    )
    dates = [day for day, _ in mismatched_days.collect()]
    date_filter = col("activity_date").isin(list(filter(None, dates)))
    if None in dates:
        date_filter |= isnull("activity_date")
    in_mismatched_bucket = expr(
        "activity_date <=> day AND bit_get(doubtful, bucket) = 1"
    )
    return df.filter(date_filter).join(
        broadcast(mismatched_days), in_mismatched_bucket, "left_semi"
    )
