"""CSV report of candidate relationships with their match statistics and validation status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallystar.audits.evidence import Relationship, profile_relationships
from tallystar.sources.tables import Tables

# Escape quotes by doubling them, as spreadsheets expect.
_CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True}


def write_relationship_report(
    tables: Tables, candidates: Sequence[Relationship], output_dir: str
) -> DataFrame:
    """Profile the candidates, write one CSV row each to a new ``output_dir``, and read it back."""
    report = profile_relationships(tables, candidates).drop("variant")
    report.repartition(1).sortWithinPartitions("edge").write.options(
        **_CSV_OPTIONS
    ).csv(output_dir)
    return (
        tables.spark.read.schema(report.schema).options(**_CSV_OPTIONS).csv(output_dir)
    )
