"""Tests for sequence packing: the planner in isolation and document packing on Spark."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtside.llm.byte_bpe import ID_TYPE, load_vocabulary
from courtside.llm.packing import assemble_sequences, pack_documents
from courtside.llm.packing_plan import (
    best_fit,
    fit_repeat_counts,
    enumerate_full_patterns,
    plan_sequences,
)
from tests.llm.brute_force import json_tokenizer, get_tokenizer_path
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows

CAPACITY, END = 96, 2


def length_histograms(count_strategy):
    return st.lists(count_strategy, min_size=1, max_size=40).map(
        lambda counts: np.array([0, *counts])
    )


@settings(deadline=None)
@given(length_histograms(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11])))
def test_plan_allocates_exactly_one_slot_per_piece(histogram):
    plan = plan_sequences(histogram)
    slot_counts = np.zeros_like(histogram)
    for pattern, count in plan:
        assert count > 0 and 0 < sum(
            length * n_pieces for length, n_pieces in pattern
        ) < len(histogram)
        for length, n_pieces in pattern:
            slot_counts[length] += n_pieces * count
    assert slot_counts.tolist() == histogram.tolist()
    assert len(plan) <= 4 * len(histogram)


@given(length_histograms(st.integers(0, 6)))
def test_histogram_best_fit_matches_per_piece_best_fit(histogram):
    free_space = []
    for length in np.repeat(np.arange(len(histogram)), histogram)[::-1]:
        free_space += [len(histogram) - 1] * all(space < length for space in free_space)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    assert sum(count for _, count in best_fit(histogram)) == len(free_space)


def test_least_squares_reconstructs_feasible_histogram():
    rng = np.random.default_rng(0)
    patterns = enumerate_full_patterns(np.ones(129))
    histogram = np.bincount(
        patterns.ravel(), np.repeat(rng.integers(0, 500, len(patterns)), 3)
    )
    selected, repeat_counts = fit_repeat_counts(patterns, histogram)
    assert (repeat_counts >= 0).all() and len(selected) <= 128
    assert np.bincount(patterns[selected].ravel(), np.repeat(repeat_counts, 3), 129)[
        1:
    ] == pytest.approx(histogram[1:], abs=5)


def test_pattern_packing_beats_best_fit_on_adversarial_input():
    histogram = np.bincount([40, 30, 30] * 600, minlength=101)
    assert [
        sum(count for _, count in planner(histogram))
        for planner in (plan_sequences, best_fit)
    ] == [600, 700]


def test_every_token_is_packed_once_in_nearly_full_sequences(spark, many_slices):
    boundary_rows = [
        (500 + size, " a" * (size - 1))
        for size in (CAPACITY - 1, CAPACITY, CAPACITY + 1, 2 * CAPACITY)
    ]
    rows = (
        make_edge_case_rows()
        + boundary_rows
        + [
            (n, generate_prose(n, n % 70) if n % 3 else "the same text")
            for n in range(400)
        ]
    )
    vocabulary = load_vocabulary(get_tokenizer_path("byte_bpe_50k.json"))
    packed = pack_documents(
        with_colliding_columns(documents(spark, rows), "length", "ids"),
        vocabulary,
        CAPACITY,
        END,
    )
    table = packed.toArrow()

    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*json_tokenizer().encode(text or "", add_special_tokens=False).ids, END],
            ID_TYPE,
        )
        for piece, end in enumerate(range(len(ids), 0, -CAPACITY)[::-1]):
            piece_tokens = ids[max(end - CAPACITY, 0) : end]
            expected.append(
                (
                    doc_id,
                    piece,
                    end - len(piece_tokens),
                    len(piece_tokens),
                    piece_tokens.tobytes(),
                    zlib.crc32(piece_tokens),
                )
            )
    assert_same_rows(
        collect_rows(table, "doc_id", "piece", "start", "length", "ids", "ids_crc32"),
        expected,
    )

    sequences = defaultdict(list)
    for sequence_id, *piece in sorted(
        collect_rows(table, "sequence_id", "offset", "length", "ids")
    ):
        sequences[sequence_id].append(piece)
    assert list(sequences) == list(range(len(sequences)))
    assert len(sequences) <= sum(piece[3] for piece in expected) / CAPACITY + 8
    for sequence_id, ids in collect_rows(
        assemble_sequences(packed), "sequence_id", "ids"
    ):
        offsets, lengths, parts = zip(*sequences.pop(sequence_id))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= CAPACITY
        )
        assert ids == b"".join(parts)
    assert not sequences

    repacked = pack_documents(
        documents(spark, rows[::-1], partitions=1),
        vocabulary,
        CAPACITY,
        END,
        with_ids=False,
    )
    assert_same_rows(collect_rows(repacked), collect_rows(table.drop("ids")))
