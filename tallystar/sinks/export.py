"""Export metric results as self-describing Parquet files.

Each query column stores its label, comment and display format as metadata. Parquet preserves that
metadata, so downstream readers can display the result from the file alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from tallystar.functions.names import quoted

_ANNOTATIONS = {
    "format_type": "string",
    "date_format": "string",
    "decimal_places": "int",
    "currency_code": "string",
    "comment": "string",
}


def export_result(result_df: DataFrame, output_path: str) -> DataFrame:
    """Write an unrounded result with its column metadata to a new folder, and read it back."""
    result_df.write.parquet(output_path)
    return result_df.sparkSession.read.parquet(output_path)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, non-null count and metadata annotations."""
    descriptions = (
        struct(
            lit(field.name).alias("column_name"),
            count(quoted(field.name)).alias("filled_rows"),
            *(
                lit(field.metadata.get(name)).cast(data_type).alias(name)
                for name, data_type in _ANNOTATIONS.items()
            ),
        )
        for field in df.schema
    )
    return df.agg(array(*descriptions).alias("columns")).select(inline("columns"))
