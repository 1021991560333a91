"""Queries that run each operator with production settings on the full tables of a ``source``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tallystar.llm.chat import format_chats
from tallystar.llm.collocations import select_top_collocations, mine_collocations
from tallystar.llm.exact_dedup import find_exact_duplicates
from tallystar.llm.jaccard import find_near_duplicate_groups
from tallystar.llm.language import identify_language, train_language_model
from tallystar.llm.mixing import Curriculum, plan_mix, round_robin_schedules
from tallystar.llm.packing import estimate_num_shards, tokenize_and_split, pack_pieces
from tallystar.llm.quality import evaluate_quality
from tallystar.llm.records import read_records, write_records
from tallystar.llm.secret_scan import KNOWN_SECRET_PATTERNS, NOVEL_KIND, find_secrets
from tallystar.llm.shingles import JaccardSimilarity
from tallystar.llm.tokens import Vocabulary
from tallystar.llm.urls import filter_urls
from tallystar.operators.frames import create_literal_df
from tallystar.session import new_scratch_path
from tallystar.sources.tables import Source, open_tables

SEQUENCE_LENGTH = 2048

# Overall weights of 3, 1 and 2 are assigned round-robin. The highest-weight sources are
# front-loaded, and the others ramp up later.
CURRICULUM = Curriculum(
    round_robin_schedules((4, 2), (0.5, 1.5), (1.5, 2.5)), budget=1.5, max_epochs=2
)

URL_RULES = (
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
)


def production_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the byte-level tokenizer from ``TOKENIZER_DIR``, with 0 as the end-of-document id."""
    return Vocabulary.load(spark, "byte_bpe_50k.json", end_id=0)


def formatted_chats(spark: SparkSession, source: Source) -> DataFrame:
    """Render conversations with their loss spans, skipping any that another one continues."""
    return format_chats(
        open_tables(spark, source)["conversations"], exchanges_per_part=2048
    )


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Plan how many words the curriculum samples from each document, and when."""
    return plan_mix(_load_documents(spark, source), CURRICULUM)


def packed_pieces(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document piece's checksum and position in the packed training sequences."""
    documents = _load_documents(spark, source)
    pieces_df = tokenize_and_split(
        documents, production_vocabulary(spark), SEQUENCE_LENGTH
    )
    checksummed_df = pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(
        checksummed_df, SEQUENCE_LENGTH, estimate_num_shards(documents, SEQUENCE_LENGTH)
    )


def near_copies(spark: SparkSession, source: Source) -> DataFrame:
    """Group near-duplicate documents at a 90% Jaccard threshold on three-word shingles."""
    return find_near_duplicate_groups(
        _load_documents(spark, source), JaccardSimilarity(words=3, percent=90)
    )


def token_records(spark: SparkSession, source: Source) -> DataFrame:
    """Write all documents as binary records, then read them back and summarize each record."""
    output_dir = new_scratch_path(spark, "token-records")
    write_records(
        _load_documents(spark, source), production_vocabulary(spark), output_dir
    )
    return read_records(spark, output_dir).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def secret_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's secret spans, counts by kind, and a digest of the known-kind spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_by_kind(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    return find_secrets(_load_documents(spark, source)).select(
        "doc_id",
        *map(count_by_kind, KNOWN_SECRET_PATTERNS),
        sha2(format_spans(filter_by_kind(*KNOWN_SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        count_by_kind(NOVEL_KIND),
    )


def quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    return evaluate_quality(_load_documents(spark, source))


def exact_copies(spark: SparkSession, source: Source) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return find_exact_duplicates(_load_documents(spark, source))


def url_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return whether each page is allowed, based on its own URL or an alias URL."""
    rules_df = create_literal_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return filter_urls(open_tables(spark, source)["pages"], rules_df)


def language_predictions(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    documents = _load_documents(spark, source)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = identify_language(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def top_collocations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each language's top 2,000 collocations of 2 to 4 words with 30 or more occurrences."""
    return select_top_collocations(
        mine_collocations(_load_documents(spark, source)), 2000
    )


def _load_documents(spark: SparkSession, source: Source) -> DataFrame:
    return open_tables(spark, source)["documents"]
