"""Document fixtures and reference helpers for the corpus tests."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from tallystar.llm.queries import production_vocabulary

# Column names the operators use internally or in their output, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "count",
    "block",
    "group",
    "kept",
    "position",
    "digest",
    "first",
    "lot",
    "_salt",
    "start",
    "length",
    "ids",
    "target",
    "score",
    "rank",
    "shard",
    "host",
    "a.b c",
)


@pytest.fixture
def cluttered():
    """Add columns with conflicting names and a map column, which Spark cannot hash or compare."""

    def add_extra_columns(frame):
        extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
        return frame.select(
            "*", *extra_columns, create_map(lit("k"), lit(1)).alias("tags")
        )

    return add_extra_columns


@pytest.fixture
def documents(frame, cluttered):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus extra columns."""

    def build(*rows: tuple):
        padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
        df = frame("doc_id long, text string, lang string, source string", *padded_rows)
        return cluttered(df.repartition(3))

    return build


@pytest.fixture(scope="session")
def sample_documents(sample_folder) -> list[dict]:
    return pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def larger_folder(sample_folder) -> str:
    return str(Path(sample_folder).with_name("sf0.01"))


@pytest.fixture(scope="session")
def vocabulary(spark):
    return production_vocabulary(spark)


@pytest.fixture(scope="session")
def encode():
    """Encode a full text directly with the tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
