"""Test substring deduplication against a brute-force index of all sliding windows."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from courtside.llm.batches import sizes_to_offsets
from courtside.llm.lempel_ziv import ReferenceBlock, suffix_array
from courtside.llm.substrings import find_repeats, remove_repeats
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_colliding_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows, settings

TOKEN_LISTS = st.lists(st.integers(0, 2), max_size=25)


def make_reference_block(sources):
    return ReferenceBlock(
        np.arange(len(sources)),
        np.array(sum(sources, []), int),
        sizes_to_offsets(list(map(len, sources))),
    )


def assert_matches_brute_force(result_df, rows, window):
    expected = [
        (
            doc_id,
            len(brute_force.words(text)),
            len(brute_force.words(text)) - len(retained_words),
            retained_words,
        )
        for (doc_id, text), retained_words in zip(
            rows, brute_force.remove_duplicate_spans(rows, window)
        )
    ]
    actual = collect_rows(
        result_df, "doc_id", "n_words", "n_removed", "kept_text", "spans"
    )
    assert_same_rows(
        [(*row[:3], brute_force.words(row[3])) for row in actual], expected
    )
    assert all(
        sum(span["end"] - span["start"] for span in row[4]) == row[2] for row in actual
    )


@given(TOKEN_LISTS)
def test_suffixes_are_sorted(tokens):
    assert suffix_array(np.array(tokens, int)).tolist() == sorted(
        range(len(tokens)), key=lambda pos: tokens[pos:]
    )


@given(
    st.lists(TOKEN_LISTS, max_size=4), TOKEN_LISTS, st.integers(0, 4), st.integers(1, 5)
)
def test_factors_are_greedy_and_cover_every_shared_window(
    sources, tokens, doc_id, min_length
):
    def has_earlier_match(start, end):
        return any(
            tuple(tokens[start:end]) in brute_force.sliding_windows(source, end - start)
            for source in sources[:doc_id]
        )

    factors = list(
        make_reference_block(sources).long_factors(
            np.array(tokens, int), doc_id, min_length
        )
    )
    assert all(
        end - start >= min_length
        and has_earlier_match(start, end)
        and not has_earlier_match(start, end + 1)
        for start, end in factors
    )
    shared_positions = {
        pos + k
        for pos in range(len(tokens))
        if has_earlier_match(pos, pos + min_length)
        for k in range(min_length)
    }
    assert {
        pos for start, end in factors for pos in range(start, end)
    } == shared_positions


def test_finds_match_spanning_factor_boundary():
    assert list(
        make_reference_block([[1, 2, 3, 4], [3, 4, 5]]).long_factors(
            np.arange(1, 7), 2, 3
        )
    ) == [(0, 4), (2, 5)]


def test_find_repeats_handles_shared_passages_duplicates_and_edge_cases(
    spark, many_slices
):
    passage = generate_prose("passage", 60)
    original = generate_prose("original", 300).split()
    edited = [word if pos % 17 else "edit" for pos, word in enumerate(original)]
    rows = [
        (n, f"{generate_prose(n, n % 30)} {passage}\t{generate_prose(-n, 7)}")
        for n in range(10, 130)
    ]
    rows += [(n, " ".join(original)) for n in range(200, 260)] + [
        (5, "\n".join(edited))
    ]
    rows += [
        (300, " ".join(original[:12])),
        (301, " ".join(original[:13])),
        (302, " ".join(original).upper()),
    ]
    rows += [
        (None, passage),
        (3000, generate_prose("no id", 30)),
        (3001, generate_prose("other", 30)),
        (2001, passage),
        *make_edge_case_rows(),
    ]
    assert_matches_brute_force(
        find_repeats(documents(spark, rows), block_bytes=20_000), rows, 13
    )


@pytest.mark.parametrize("window", [1, 6])
def test_find_repeats_handles_small_vocabulary_with_dense_overlaps(
    spark, many_slices, window
):
    rng = random.Random(window)
    rows = [
        (rng.randrange(90), " ".join(rng.choices("abcd", k=rng.randrange(50))))
        for _ in range(100)
    ]
    assert_matches_brute_force(
        find_repeats(documents(spark, rows), window, block_bytes=200), rows, window
    )


def test_remove_repeats_preserves_whitespace_other_columns_and_unaffected_rows(spark):
    cases = [
        (1, "a b c d", "a b c d"),
        (2, "x\ty\n\na b  c d\nz  w\n", "x\ty\n\nz  w\n"),
        (3, "q\nb c d ", "q"),
        (4, " a b c", ""),
        (5, "m n o m n o  ", "m n o m n o  "),
        (6, None, None),
        (None, "a b c d", "a b c d"),
    ]
    input_df, expected_df = (
        with_colliding_columns(
            documents(spark, [(row[0], row[k]) for row in cases * 2])
        )
        for k in (1, 2)
    )
    cleaned_df = remove_repeats(input_df, window=3)
    assert cleaned_df.dtypes == input_df.dtypes
    assert_same_rows(collect_rows(cleaned_df), collect_rows(expected_df))


@pytest.mark.parametrize("operator", [find_repeats, remove_repeats])
def test_text_is_shuffled_once(spark, small_folder, operator):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            operator(spark.read.parquet(f"{small_folder}/documents.parquet"))
        )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sorted("IsNotNull(doc_id)" in scan for scan in scans) == [False, True]
