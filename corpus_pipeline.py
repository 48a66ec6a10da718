"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages except the last preserve
the input schema and update `n_chars` when `text` changes. Handling of nulls, empty text and duplicate rows is defined by
the underlying operators. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from courtside.llm import queries
from courtside.llm.packing import pack_documents
from courtside.llm.quality import drop_low_quality
from courtside.llm.secret_scan import (
    fit_secret_scanner,
    redact_secrets,
    generate_seed_findings,
)
from courtside.llm.simhash import drop_near_duplicates
from courtside.llm.substrings import remove_repeats
from courtside.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is junk, null, shorter than ten words or highly repetitive."""
    return drop_low_quality(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that also occur in a document with a lower id. Rows are kept even if their text becomes empty."""
    return remove_repeats(docs, queries.MIN_REPEAT_WORDS)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. No rows are dropped, and text without credentials is unchanged."""
    return redact_secrets(docs, fit_secret_scanner(generate_seed_findings(docs)))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence."""
    vocabulary = queries.vocabulary(queries.TRAINING_VOCABULARY)
    return pack_documents(docs, vocabulary, queries.SEQUENCE_TOKENS, queries.END_ID)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("secret_scans", secret_scans),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
