"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, including extra columns with any name. No stage
truncates long texts, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tallystar.llm.exact_dedup import drop_exact_duplicates
from tallystar.llm.jaccard import drop_near_duplicates
from tallystar.llm.mixing import mix_documents
from tallystar.llm.packing import pack_in_order
from tallystar.llm.quality import filter_by_quality
from tallystar.llm.queries import CURRICULUM, SEQUENCE_LENGTH, production_vocabulary
from tallystar.llm.shingles import JaccardSimilarity
from tallystar.session import create_session, new_scratch_path
from tallystar.sources.tables import open_tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the outlier bounds for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group, and duplicate
    rows get the same result.
    """
    return filter_by_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id.

    Null text is treated as empty, null ids rank lowest, and only one of any identical rows is kept.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Rows with no words
    or no id are never linked and are always kept. Of the other rows, at most one per id is kept.
    """
    return drop_near_duplicates(docs, JaccardSimilarity(words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice according to the curriculum, in training order.

    Texts with no words are never sampled. A null source is treated as its own source, and
    duplicate rows are counted separately.
    """
    return mix_documents(docs, CURRICULUM)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack sampled documents into training sequences, returning each piece's token ids and checksum.

    The mixed rows are in training order whether or not they were persisted, and the sequences
    preserve that order. A null or empty text yields only the end-of-text token. Rows with a null
    or duplicate id are all packed.
    """
    packed = pack_in_order(docs, None, production_vocabulary(spark), SEQUENCE_LENGTH)
    piece_columns = (
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
    )
    return packed.select(*piece_columns, "sequence_id", "offset", "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result to ``output_dir`` or a scratch path."""
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = open_tables(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result of each stage")
    options = parser.parse_args()
    run(create_session(), options.source, options.output)
