"""Command-line interface. Each subcommand applies one operator, with its production settings, to a Parquet table.

Unlike the queries, which return digests, the commands write the full texts and token ids, so the output of a filter
can be used as input to the next command. The destination must not exist; existing data is never overwritten.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from courtside.llm import queries
from courtside.llm.byte_bpe import encode
from courtside.llm.embedding_dedup import group_similar_embeddings
from courtside.llm.language_id import fit_language_identifier, identify_languages
from courtside.llm.language_model import fit_language_model, score_documents
from courtside.llm.packing import assemble_sequences, pack_documents
from courtside.llm.quality import drop_low_quality
from courtside.llm.secret_scan import (
    fit_secret_scanner,
    redact_secrets,
    generate_seed_findings,
)
from courtside.llm.sharding import write_shards
from courtside.llm.simhash import drop_near_duplicates
from courtside.llm.substrings import remove_repeats
from courtside.session import start_session


def drop_junk(docs: DataFrame, destination: str) -> None:
    """Write the documents that the quality rules keep."""
    drop_low_quality(docs).write.parquet(destination)


def drop_copies(docs: DataFrame, destination: str) -> None:
    """Write one document of each group of copies and near copies."""
    drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    ).write.parquet(destination)


def cut_repeats(docs: DataFrame, destination: str) -> None:
    """Write all documents, without the passages that a document with a lower id has too."""
    remove_repeats(docs, queries.MIN_REPEAT_WORDS).write.parquet(destination)


def redact(docs: DataFrame, destination: str) -> None:
    """Write all documents, with their credentials masked."""
    redact_secrets(
        docs, fit_secret_scanner(generate_seed_findings(docs))
    ).write.parquet(destination)


def tag_languages(docs: DataFrame, destination: str) -> None:
    """Write all documents with a predicted language, learned from those that have a `lang`."""
    identify_languages(docs, fit_language_identifier(docs)).write.parquet(destination)


def score(docs: DataFrame, destination: str) -> None:
    """Write each document's log10 probability under a language model of all the documents."""
    score_documents(docs, fit_language_model(docs)).write.parquet(destination)


def tokenize(docs: DataFrame, destination: str) -> None:
    """Write all documents with their multilingual token ids and the offsets of those."""
    encode(
        docs, queries.vocabulary(queries.MULTILINGUAL_VOCABULARY), offsets=True
    ).write.parquet(destination)


def pack(docs: DataFrame, destination: str) -> None:
    """Write training sequences: their token ids, and the ids and lengths of the documents in them."""
    vocabulary = queries.vocabulary(queries.TRAINING_VOCABULARY)
    pieces = pack_documents(docs, vocabulary, queries.SEQUENCE_TOKENS, queries.END_ID)
    assemble_sequences(pieces).write.parquet(destination)


def shard(docs: DataFrame, destination: str) -> None:
    """Write all documents into shuffled shards, each with the same mixture of `source`."""
    write_shards(docs, destination, queries.NUM_SHARDS)


def group_vectors(embeddings: DataFrame, destination: str) -> None:
    """Write the group of near duplicates of each `vec_id`, judged by its `embedding`."""
    group_similar_embeddings(embeddings, queries.MIN_COSINE).write.parquet(destination)


COMMANDS = (
    drop_junk,
    drop_copies,
    cut_repeats,
    redact,
    tag_languages,
    score,
    tokenize,
    pack,
    shard,
    group_vectors,
)


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="courtside.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument("source", help="a Parquet file or folder")
        subparser.add_argument("destination", help="a folder that does not exist yet")
        subparser.set_defaults(command=command)
    args = parser.parse_args(arguments)
    args.command(start_session().read.parquet(args.source), args.destination)
