"""Column expressions for text and row hashing. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sha2,
    to_json,
    transform,
    translate,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split the text into an array of words, preserving their order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_digest(row: Column) -> Column:
    """Hash a struct with SHA-256, supporting any field type (even maps) and microsecond times."""
    micros_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    json_options = {
        "timestampFormat": f"{micros_format}XXXXX",
        "timestampNTZFormat": micros_format,
    }
    return unhex(sha2(to_json(row, json_options), 256))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark does not eliminate common subexpressions inside lambdas, so an array referenced by a
    lambda would otherwise be recomputed for each element.
    """
    return transform(array(value), lambda bound: func(bound))[0]
