"""Join key statistics, used to decide which joins fact rows without a key should bypass.

The statistics only choose between equivalent plans, so a sample of files is sufficient.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import compress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, xxhash64

from tallystar.functions.names import text
from tallystar.operators.frames import (
    count_input_files,
    estimate_input_bytes,
    summarize,
)

SAMPLED_FILES = 64
MAX_PATTERNS = 4096
PATTERN_CACHE_SIZE = 64

# Approximate cost of rescanning a row, relative to the cost of shuffling and joining it.
SCAN_COST = 0.2

# Maps a set of edges to the number of rows that have join keys for exactly those edges.
KeyPatternCounts = Mapping[frozenset[str], int]

_remembered: dict[tuple, KeyPatternCounts] = {}


def count_key_patterns(fact: DataFrame, keyed: Mapping[str, str]) -> DataFrame:
    """Count ``fact_rows`` by ``keyed_edges``. ``keyed`` maps each edge to its has-key predicate."""
    names = ", ".join(
        f"IF({condition}, {text(name)}, NULL)" for name, condition in keyed.items()
    )
    return summarize(
        fact, [f"array_compact(array({names})) AS keyed_edges"], fact_rows="count(*)"
    )


def sample_key_patterns(fact: DataFrame, keyed: Mapping[str, str]) -> KeyPatternCounts:
    """Count the most frequent key patterns in a sample, cached until the input size changes."""
    if not keyed or fact.isStreaming:
        return {}
    # Grouping by boolean flags uses code generation; grouping by an array of names does not.
    flags = [
        f"({cond}) IS TRUE AS _keyed_{index}"
        for index, cond in enumerate(keyed.values())
    ]
    counts_df = summarize(sample_by_file(fact), flags, fact_rows="count(*)")
    app_id = fact.sparkSession.sparkContext.applicationId
    cache_key = (
        app_id,
        counts_df.semanticHash(),
        estimate_input_bytes(counts_df),
        *keyed,
    )
    if (patterns := _remembered.get(cache_key)) is None:
        top_patterns = counts_df.orderBy(desc("fact_rows")).take(MAX_PATTERNS)
        patterns = {
            frozenset(compress(keyed, has_key)): count
            for *has_key, count in top_patterns
        }
        if len(_remembered) >= PATTERN_CACHE_SIZE:
            _remembered.clear()
        _remembered[cache_key] = patterns
    return patterns


def sample_by_file(fact: DataFrame) -> DataFrame:
    """Sample about ``SAMPLED_FILES`` files from across a table, without opening the others.

    The DataFrame is returned unchanged if it has few files or is not a plain file scan.
    """
    num_buckets = count_input_files(fact) // SAMPLED_FILES
    if num_buckets < 2:
        return fact
    try:
        metadata = fact.metadataColumn("_metadata")
    except AnalysisException:
        return fact
    return fact.filter(
        xxhash64(metadata["file_name"], metadata["file_size"]) % num_buckets == 0
    )


def select_bypass_edges(patterns: KeyPatternCounts, edges: Iterable[str]) -> set[str]:
    """Select the edges whose bypass saves the most shuffled rows, if that outweighs a second scan.

    A row bypasses the joins only if it has no key for any selected edge. Each greedy step adds the
    edge that leaves the most such rows, which favours edges whose keys are populated together.
    """
    remaining, selected, best = list(edges), set(), set()
    best_savings = SCAN_COST * sum(patterns.values())

    def count_bypass_rows(names: set[str]) -> int:
        return sum(
            count for pattern, count in patterns.items() if pattern.isdisjoint(names)
        )

    while remaining:
        edge = max(remaining, key=lambda name: count_bypass_rows(selected | {name}))
        remaining.remove(edge)
        selected = selected | {edge}
        if (savings := len(selected) * count_bypass_rows(selected)) > best_savings:
            best, best_savings = selected, savings
    return best
