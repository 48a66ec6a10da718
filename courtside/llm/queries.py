"""Queries that run each corpus operator with its production settings on a folder's `documents` or `embeddings`.

To keep the results compact, the texts and token ids returned by the operators are replaced with digests.
"""

import os
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.byte_bpe import encode, load_vocabulary
from courtside.llm.documents import split_on_whitespace
from courtside.llm.embedding_dedup import group_similar_embeddings
from courtside.llm.language_id import fit_language_identifier, identify_languages
from courtside.llm.language_model import fit_language_model, score_documents
from courtside.llm.packing import pack_documents
from courtside.llm.quality import score_quality
from courtside.llm.secret_scan import (
    fit_secret_scanner,
    format_spans,
    scan_secrets,
    generate_seed_findings,
)
from courtside.llm.sharding import assign_shards
from courtside.llm.simhash import group_by_simhash
from courtside.llm.substrings import find_repeats

MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS, END_ID = 1024, 2
MIN_REPEAT_WORDS = 13
NUM_SHARDS = 16
MIN_COSINE = 0.95
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
NUM_FOLDS = 5

# DuckDB reference query for `repeated_passages`. Not designed to scale.
REPEATED_PASSAGES_SQL = (
    resources.files(__package__) / "sql" / "repeated_passages.sql"
).read_text(encoding="utf-8")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary(filename: str, tokenizer_folder: str | None = None) -> str:
    """Load a vocabulary from `tokenizer_folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return load_vocabulary(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"]) / filename
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per base rule, a digest of those spans, and all base and learned spans."""
    docs = read_documents(spark, folder)
    scanned_df = scan_secrets(docs, fit_secret_scanner(generate_seed_findings(docs)))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    base_kinds = ("assign", "access", "hex")
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, folder: str, *, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's multilingual token count and digests of its token ids, decoded bytes and offsets."""
    vocab = vocabulary(MULTILINGUAL_VOCABULARY, tokenizer_folder)
    return encode(
        read_documents(spark, folder), vocab, offsets=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        F.crc32(F.concat("token_starts", "token_ends")).alias("offsets_crc32"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, *, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each document piece after packing into 1,024-token sequences."""
    vocab = vocabulary(TRAINING_VOCABULARY, tokenizer_folder)
    return pack_documents(
        read_documents(spark, folder), vocab, SEQUENCE_TOKENS, END_ID, with_ids=False
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 13-word passages duplicated from earlier documents, and hash the other words."""
    kept_words = F.array_join(split_on_whitespace(F.col("kept_text")), " ")
    repeats_df = find_repeats(read_documents(spark, folder), MIN_REPEAT_WORDS)
    return repeats_df.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256")
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot across 16 shards with equal row counts, stratified by source."""
    return assign_shards(read_documents(spark, folder), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base statistics, whether it is kept, and the posterior probability that it is good."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return score_quality(read_documents(spark, folder)).select(
        "doc_id", *stat_cols, "base_failed", "kept", "quality"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its group, and whether deduplication keeps it."""
    return group_similar_embeddings(
        spark.read.parquet(f"{folder}/embeddings.parquet"), MIN_COSINE
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming distance <= 2."""
    groups_df = group_by_simhash(
        read_documents(spark, folder), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under unigram and recurrent models trained on four of five folds."""
    docs = read_documents(spark, folder)
    is_held_out = _is_in_fold(1)
    model = fit_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels from four of five folds."""
    docs = read_documents(spark, folder)
    is_held_out = _is_in_fold(0)
    predictions_df = identify_languages(
        docs, fit_language_identifier(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def _is_in_fold(fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)
