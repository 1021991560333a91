"""Row hashes and checksums that are independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallystar.functions.names import quoted


def to_hashable(df: DataFrame, name: str) -> str:
    """Return a column expression that Spark can hash and group by, serializing maps to JSON."""
    contains_map = "map<" in df.schema[name].dataType.simpleString()
    return f"to_json({quoted(name)})" if contains_map else quoted(name)


def row_hash(df: DataFrame, columns: Sequence[str]) -> str:
    """Return a SQL expression for a 64-bit hash of the columns.

    Spark's hash functions skip nulls, so a null flag is hashed along with each column.
    """
    hash_inputs = (
        f"{to_hashable(df, name)}, {quoted(name)} IS NULL" for name in columns
    )
    return f"xxhash64({', '.join(hash_inputs)})"


def checksum(hash_expr: str) -> str:
    """Return an aggregate expression for the exact sum of row hashes, or 0 for empty input.

    A dropped row and a duplicated row cancel out in a row count, but in this checksum only with
    probability 2^-64. Checksums are additive across partitions.

    Summing wide decimals is slow, so each hash is split into three bit ranges that are summed as
    BIGINTs, which supports 2^42 rows without overflow.
    """
    low, middle, high = (
        f"shiftright(BIGINT({hash_expr}), {shift})" for shift in (0, 21, 42)
    )
    chunks = {1: f"{low} & {2**21 - 1}", 2**21: f"{middle} & {2**21 - 1}", 2**42: high}
    sums = (
        f"CAST(sum({chunk}) AS DECIMAL(20, 0)) * {weight}"
        for weight, chunk in chunks.items()
    )
    return f"nvl(CAST({' + '.join(sums)} AS DECIMAL(38, 0)), 0)"
