"""Test SimHash fingerprints, BK-trees and grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from courtside.llm.bk_tree import build_tree, search_tree
from courtside.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_links,
    group_by_simhash,
)
from courtside.operators.frames import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_colliding_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows, settings

UINT64_MASK = 2**64 - 1


def make_clustered_fingerprints(count):
    """Generate fingerprints by random walks. Half the steps flip only low bits, so many fingerprints share a band."""
    rng = random.Random(count)
    fingerprints = [0, UINT64_MASK]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(rng.choice([20, 64])), rng.randint(1, 4))
        )
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(fingerprints) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints(1500)
    probes = make_clustered_fingerprints(300)
    nodes, edges = build_tree(fingerprints)
    assert (np.bitwise_count(nodes[1:] ^ nodes[edges // 65]) == edges % 65).all()
    probe_indices, match_indices = np.nonzero(
        np.bitwise_count(probes[:, None] ^ fingerprints) <= radius
    )
    assert sorted(zip(*search_tree(nodes, edges, probes, radius))) == sorted(
        zip(probes[probe_indices], fingerprints[match_indices])
    )


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_splitting_shards_preserves_connected_components(
    spark, many_slices, max_distance
):
    fingerprints = make_clustered_fingerprints(500).view(np.int64).tolist()
    fingerprints_df = create_small_dataframe(
        spark,
        [(fingerprint,) for fingerprint in fingerprints * 2],
        "fingerprint bigint",
    )
    links = collect_rows(
        find_fingerprint_links(fingerprints_df, max_distance, tree_size=16)
    )
    expected_links = [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) & UINT64_MASK).bit_count() <= max_distance
    ]
    assert brute_force.find_connected_components(
        fingerprints, links
    ) == brute_force.find_connected_components(fingerprints, expected_links)


def test_groups_match_brute_force_and_deduplicate_to_one_row_each(spark):
    words = generate_prose("original", 700).split()
    rows = [
        (n, " ".join([*words[: 5 * n], "edit", *words[5 * n + 1 :]])) for n in range(60)
    ]
    rows += [(100 + n, generate_prose(n % 20, 30)) for n in range(60)] + [
        (None, generate_prose(3, 30).upper()),
        *make_edge_case_rows(),
    ]
    fingerprints = [brute_force.fingerprint(text) for _, text in rows]
    links = [
        (left, right)
        for left, right in combinations(set(fingerprints), 2)
        if (left ^ right).bit_count() <= 2
    ]
    roots = brute_force.find_connected_components(fingerprints, links)
    sorted_by_id = sorted(
        zip(rows, fingerprints),
        key=lambda pair: (pair[0][0] is None, pair[0][0]),
        reverse=True,
    )
    representatives = {roots[fingerprint]: row for row, fingerprint in sorted_by_id}
    assert len(links) > 10

    docs_df = with_colliding_columns(documents(spark, rows), "component_id")
    actual = collect_rows(
        group_by_simhash(docs_df), "doc_id", "fingerprint", "component_id"
    )
    expected = [
        (row[0], fingerprint, representatives[roots[fingerprint]][0])
        for row, fingerprint in zip(rows, fingerprints)
    ]
    assert_same_rows(
        [
            (doc_id, fingerprint & UINT64_MASK, component_id)
            for doc_id, fingerprint, component_id in actual
        ],
        expected,
    )
    expected_df = with_colliding_columns(
        documents(spark, representatives.values()), "component_id"
    )
    assert_same_rows(
        collect_rows(drop_near_duplicates(docs_df)), collect_rows(expected_df)
    )


def test_drop_near_duplicates_shuffles_text_once(spark, small_folder):
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(f"{small_folder}/documents.parquet")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_above_scan, plan_from_scan = get_executed_plan(deduplicated_df).split(
            "FileScan", 1
        )
    assert (
        plan_above_scan.count("Exchange") == 1
        and "text#" in plan_from_scan.splitlines()[0]
    )
