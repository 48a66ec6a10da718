"""Tests for the queries with production settings: on the test tables, on empty tables and chained as a pipeline."""

import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from courtside.llm import queries
from courtside.llm.byte_bpe import ID_TYPE
from courtside.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows

QUERIES = [
    corpus_pipeline.run,
    queries.secret_spans,
    queries.token_round_trip,
    queries.packed_pieces,
    queries.repeated_passages,
    queries.shard_manifest,
    queries.quality_verdicts,
    queries.embedding_duplicates,
    queries.simhash_duplicates,
    queries.document_likelihoods,
    queries.document_languages,
]


def run_all_queries(spark, data_dir):
    with ThreadPoolExecutor(max_workers=3) as pool:
        return dict(
            zip(
                QUERIES,
                pool.map(lambda query: query(spark, data_dir).toArrow(), QUERIES),
            )
        )


def fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.fixture(scope="module")
def results(spark, small_folder):
    return run_all_queries(spark, small_folder)


@pytest.fixture(scope="module")
def texts(small_folder):
    return dict(
        collect_rows(
            pq.read_table(f"{small_folder}/documents.parquet"), "doc_id", "text"
        )
    )


def test_secret_spans(results, texts):
    def build_expected_row(doc_id, text):
        spans = brute_force.find_reference_secrets(text, whole_matches=True)
        formatted = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(span[0] for span in spans)
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256(formatted),
            formatted,
        )

    assert_same_rows(
        collect_rows(results[queries.secret_spans]),
        [build_expected_row(*row) for row in texts.items()],
    )


def test_token_round_trip(results, texts):
    ids = {
        doc_id: np.array(
            brute_force.rank_encoding().encode_ordinary(texts[doc_id]), ID_TYPE
        )
        for doc_id in texts
    }
    expected = [
        (doc_id, len(ids[doc_id]), sha256(ids[doc_id]), sha256(text))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        collect_rows(results[queries.token_round_trip].drop("offsets_crc32")), expected
    )


def test_packed_pieces(results, texts):
    encoded = brute_force.json_tokenizer().encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    n_tokens = sum(len(ids) + 1 for ids in encoded)
    lengths, sequence_ids = zip(
        *collect_rows(results[queries.packed_pieces], "length", "sequence_id")
    )
    assert sum(lengths) == n_tokens
    assert len(set(sequence_ids)) <= 1.03 * n_tokens / 1024


def test_repeated_passages(results, texts):
    deduplicated = brute_force.remove_duplicate_spans(texts.items(), 13)
    expected = [
        (doc_id, sha256(" ".join(words))) for doc_id, words in zip(texts, deduplicated)
    ]
    assert_same_rows(
        collect_rows(results[queries.repeated_passages], "doc_id", "kept_sha256"),
        expected,
    )


def test_repeated_passages_match_reference_sql(results, small_folder):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_folder}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_rows(
        collect_rows(results[queries.repeated_passages]), collect_rows(expected)
    )


def test_shard_manifest(results, texts):
    manifest = results[queries.shard_manifest]
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for n, text in texts.items()
    ]
    assert_same_rows(
        collect_rows(manifest, "doc_id", "size", "text_crc32", "law", "grown_shard"),
        expected,
    )
    assert set(np.bincount(manifest["shard"], minlength=16) - len(texts) // 16) <= {
        0,
        1,
    }


def test_quality_verdicts_match_held_out_labels(results, small_folder):
    labels = dict(
        collect_rows(
            pq.read_table(f"{small_folder}/labels.parquet"), "doc_id", "quality"
        )
    )
    predictions = collect_rows(
        results[queries.quality_verdicts], "doc_id", "kept", "base_failed"
    )
    assert (
        np.mean(
            [
                kept == labels[n]
                for n, kept, failed in predictions
                if n in labels and not failed
            ]
        )
        > 0.98
    )


def test_simhash_duplicates(results, texts):
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= 2
    ]
    expected = [
        (n, f"{fingerprints[n]:016x}", component_id)
        for n, component_id in brute_force.find_connected_components(
            fingerprints, edges
        ).items()
    ]
    assert_same_rows(collect_rows(results[queries.simhash_duplicates]), expected)


def test_document_likelihoods(results, texts):
    n_train_tokens, unigram_scorer = brute_force.fit_unigram_scorer(
        text for doc_id, text in texts.items() if fold(doc_id) != 1
    )
    expected = [
        (doc_id, fold(doc_id) == 1, n_train_tokens, *unigram_scorer(text))
        for doc_id, text in texts.items()
    ]
    scored = results[queries.document_likelihoods]
    columns = (
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
    )
    assert_same_rows(collect_rows(scored, *columns), expected)
    held_out = scored.to_pandas().query("held_out")
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_document_languages(results, small_folder):
    labels = dict(
        collect_rows(
            pq.read_table(f"{small_folder}/documents.parquet"), "doc_id", "lang"
        )
    )
    predictions = collect_rows(
        results[queries.document_languages], "doc_id", "held_out", "lang_pred"
    )
    assert sorted(row[:2] for row in predictions) == [
        (doc_id, fold(doc_id) == 0) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                language == labels[doc_id]
                for doc_id, held_out, language in predictions
                if held_out
            ]
        )
        > 0.95
    )


def test_empty_input_returns_empty_result_with_same_column_types(
    spark, results, small_folder, tmp_path
):
    for name in ("documents.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_folder}/{name}").empty_table(), tmp_path / name
        )
    for query, result in run_all_queries(spark, str(tmp_path)).items():
        assert (result.num_rows, result.schema.types) == (
            0,
            results[query].schema.types,
        )


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark):
    clean_texts = {n: generate_prose(n, 100 + n) for n in range(40)}
    passage = generate_prose("passage", 60)
    # The junk text and the credential are synthetic test data.
    dirty_texts = {
        50: " | ".join(generate_prose(50, 80).split()),
        51: clean_texts[1],
        52: clean_texts[2].replace(" ", "  ").replace("the", "The"),
        53: f"{generate_prose(53, 90)}\n{passage}",
        54: f"{generate_prose(54, 90)}\n{passage}\n{generate_prose(-54, 20)}",
        55: f'{generate_prose(55, 90)} token = "{"0f3a" * 10}" is old.',
    }
    docs = with_colliding_columns(
        documents(
            spark, [*clean_texts.items(), *dirty_texts.items(), *make_edge_case_rows()]
        )
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, input_docs = materialize(stage(spark, docs, "")), docs
        assert docs.dtypes == input_docs.dtypes

    tokens_by_doc = defaultdict(list)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").where(
        "doc_id BETWEEN 0 AND 99"
    )
    for doc_id, _, ids in sorted(collect_rows(pieces, "doc_id", "piece", "ids")):
        tokens_by_doc[doc_id] += np.frombuffer(ids, ID_TYPE).tolist()
    assert {
        doc_id: brute_force.json_tokenizer().decode(ids[:-1])
        for doc_id, ids in tokens_by_doc.items()
    } == clean_texts | {
        53: dirty_texts[53],
        54: f"{generate_prose(54, 90)}\n{generate_prose(-54, 20)}",
        55: f'{generate_prose(55, 90)} token = "[REDACTED]" is old.',
    }
