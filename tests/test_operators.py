"""Tests for the generic operators against brute-force results, on skewed data with a hot key split across many tasks."""

import math
import random
from datetime import date
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.operators import sequences
from courtside.operators.components import connected_components
from courtside.operators.distributions import (
    compute_distribution,
    quantile,
    standard_deviation,
)
from courtside.operators.frames import create_small_dataframe
from courtside.operators.joins import as_of_join, lookup_join
from courtside.operators.kd_tree import nearest, compute_search_radii
from courtside.operators.linear_systems import resident_gram_matrix, resident_matrix
from courtside.operators.neighbours import find_nearest_neighbours
from courtside.operators.ranges import compute_covering_ranges, in_ranges
from courtside.operators.ranking import (
    get_earliest_records,
    get_latest_records,
    get_top_n,
)
from courtside.sources.scratch import materialize
from tests.support import assert_same_rows, get_executed_plan, collect_rows, settings

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.mark.parametrize("size", [9, 300])
def test_running_aggregates_carry_across_partitions(spark, size):
    rng = random.Random(size)
    keys = ["hot"] * 6 + ["a", "z", None]
    rows = [
        (rng.choice(keys), seq_no, rng.choice([-3, 4, 4, 4, seq_no]))
        for seq_no in range(size)
    ]
    result = sequences.running(
        create_small_dataframe(spark, rows, "key string, turn int, value bigint"),
        ["key"],
        [F.desc("turn")],
        total=sequences.total("value"),
        high=sequences.preceding_max("value"),
        mean=sequences.moving_average("value", 4),
        run=sequences.run_number("value"),
    )

    expected = []
    for key in {row[0] for row in rows}:
        group_rows = [row for row in reversed(rows) if row[0] == key]
        values = [value for _, _, value in group_rows]
        for index, (row, total) in enumerate(zip(group_rows, accumulate(values))):
            prefix = values[: index + 1]
            run_count = len(list(groupby(prefix)))
            expected.append(
                (
                    *row,
                    total,
                    max(prefix[:-1], default=None),
                    float(np.mean(prefix[-4:])),
                    run_count,
                )
            )
    assert_same_rows(collect_rows(result), expected)


def test_consecutive_nulls_form_one_run_across_partitions(spark):
    df = spark.range(50).select(
        "id", F.lit(1).alias("key"), F.lit(None).cast("string").alias("value")
    )
    numbered = sequences.running(df, ["key"], ["id"], run=sequences.run_number("value"))
    assert set(collect_rows(numbered, "run")) == {(1,)}


def test_rows_are_numbered_without_gaps(spark):
    df = spark.range(200).withColumn("parity", F.col("id") % 2)
    overall = sequences.number_rows(df, [F.desc("id")], "no")
    grouped = sequences.number_rows(df, ["id"], "no", per=["parity"])
    assert sorted(collect_rows(overall, "id", "no")) == [
        (row_id, 200 - row_id) for row_id in range(200)
    ]
    assert sorted(collect_rows(grouped, "id", "no")) == [
        (row_id, row_id // 2 + 1) for row_id in range(200)
    ]


def test_quantiles_and_standard_deviation_match_numpy(spark):
    rng = random.Random(3)
    groups = {
        "wide": [rng.random() for _ in range(333)],
        "tied": [1.0, 2.0, 2.0, 2.0, 10.0, 10.0],
        None: [4.0, 5.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    distribution = compute_distribution(
        create_small_dataframe(spark, rows, "key string, value double"),
        ["key"],
        "value",
    )
    probabilities = (0.0, 0.25, 0.5, 0.99, 1.0)
    quantile_columns = (
        quantile("value", p).alias(f"q{index}") for index, p in enumerate(probabilities)
    )
    result = distribution.groupBy("key").agg(
        *quantile_columns, standard_deviation("value").alias("std")
    )
    expected = [
        (key, *np.quantile(values, probabilities), np.std(values, ddof=1))
        for key, values in groups.items()
    ]
    assert_same_rows(collect_rows(result), expected)


def test_latest_and_earliest_records_preserve_whole_rows(spark):
    df = create_small_dataframe(
        spark,
        [("a", 1, "old"), ("a", 2, None), ("a", 2, None)],
        "key string, turn int, note string",
    )
    assert collect_rows(get_latest_records(df, ["key"], "turn")) == [("a", 2, None)]
    assert collect_rows(get_earliest_records(df, ["key"], "turn")) == [("a", 1, "old")]


def test_ranking_applies_window_group_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=3).withColumn("key", F.col("id") % 2)
    for ranked in (
        get_latest_records(df, ["key"], "id"),
        get_top_n(df, ["id"], 3, per=["key"]),
    ):
        assert any(
            "WindowGroupLimit" in line and "Partial" in line
            for line in get_executed_plan(ranked).splitlines()
        )


def test_lookup_join_is_null_safe_only_when_requested(spark):
    df = create_small_dataframe(spark, [(1,), (None,)], "key int")
    lookup = create_small_dataframe(
        spark, [(1, "one"), (None, "none")], "key int, name string"
    )
    assert_same_rows(
        collect_rows(lookup_join(df, lookup, ["key"], "left")),
        [(1, "one"), (None, None)],
    )
    assert_same_rows(
        collect_rows(lookup_join(df, lookup, ["key"], match_nulls=True)),
        [(1, "one"), (None, "none")],
    )


def test_lookup_join_allows_aqe_skew_splitting_unlike_plain_join(spark):
    df = spark.range(30_000, numPartitions=6).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    key_counts = df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "30",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }

    def uses_skew_join(joined):
        return "skew=true" in get_executed_plan(
            joined.groupBy("key").agg(F.max(joined.id + F.col("count")))
        )

    with settings(spark, skew_join_conf):
        assert uses_skew_join(lookup_join(df, key_counts, ["key"]))
        assert not uses_skew_join(df.join(key_counts, "key"))


def test_as_of_join_matches_latest_record_on_or_before_date(spark):
    days = [date(2024, 1, day) for day in (1, 2, 3, 4, 4)]
    df = create_small_dataframe(
        spark, [*(("a", day) for day in days), ("b", days[2])], "key string, day date"
    )
    timeline = create_small_dataframe(
        spark,
        [("a", days[1], "in"), ("a", days[3], None)],
        "key string, since date, state string",
    )
    joined = as_of_join(df, timeline, "key", day="day", since="since").orderBy(
        "key", "day"
    )
    no_match = (None, None)
    assert collect_rows(joined, "since", "state") == [
        no_match,
        *[(days[1], "in")] * 2,
        *[(days[3], None)] * 2,
        no_match,
    ]


def test_matrix_product_shuffles_only_the_vector_and_splits_hot_key(spark, monkeypatch):
    monkeypatch.setattr(
        "courtside.operators.linear_systems._ENTRIES_PER_PARTITION", 100
    )
    entries = materialize(
        spark.range(3000).withColumn(
            "key", F.when(F.col("id") % 2 > 0, F.col("id")).otherwise(0)
        )
    )
    vector = spark.range(3000).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("value")
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), resident_matrix(entries, ["key"]) as multiply:
        product = multiply(vector).withColumn("task", F.spark_partition_id())
        plan_above_cache_scan = get_executed_plan(product).split("InMemoryTableScan")[0]
        rows = product.collect()
    assert (
        "SortMergeJoin" in plan_above_cache_scan
        and "Exchange" not in plan_above_cache_scan
    )
    assert sorted((row.id, row.value) for row in rows) == [
        (n, n + 1 if n % 2 else 1) for n in range(3000)
    ]
    assert len({row.task for row in rows if row.key == 0}) > 2


def test_gram_product_matches_dense_product_regardless_of_grouping(spark, monkeypatch):
    monkeypatch.setattr(
        "courtside.operators.linear_systems._ENTRIES_PER_PARTITION", 100
    )
    monkeypatch.setattr("courtside.operators.linear_systems._ENTRIES_PER_BLOCK", 40)
    rng = np.random.default_rng(0)
    matrix = rng.integers(-1, 2, (30, 20))
    values = rng.standard_normal(20)
    groups = ["large", "large", "large", "small", None]
    nonzero_entries = [
        (r, c, int(weight), rng.choice(groups))
        for (r, c), weight in np.ndenumerate(matrix)
        if weight
    ]
    entries = materialize(
        create_small_dataframe(spark, nonzero_entries, "r int, c int, w int, g string")
    )
    vector = create_small_dataframe(
        spark, enumerate(values.tolist()), "c int, value double"
    )
    with resident_gram_matrix(
        entries, row="r", column="c", weight="w", group="g"
    ) as multiply:
        product = collect_rows(multiply(vector).groupBy("c").sum("value"))
    assert_same_rows(product, enumerate((matrix.T @ matrix @ values).tolist()))


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None, 5],
        [3, *range(10**6, 10**6 + 500)],
        [-(2**63), *range(0, 2**63, 2**56)],
    ],
)
def test_bounded_number_of_ranges_covers_all_keys_and_skips_large_gaps(spark, keys):
    df = create_small_dataframe(spark, zip(keys), "key bigint")
    ranges = compute_covering_ranges(df, "key")
    assert df.filter(in_ranges("key", ranges)).count() == len(set(keys) - {None})
    assert len(ranges) <= 32 and not any(
        low <= gap <= high for low, high in ranges[:1] for gap in (-1, 1000)
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(5).sample(range(100, 300), 200)
    edges = [("a", *pair) for pair in zip(chain, chain[1:])] + [
        ("a", 50, leaf) for leaf in range(1, 40)
    ]
    edges += [(None, 299, 50), (None, 50, 299), (None, 7, 7), (None, 8, None)]
    components = connected_components(
        create_small_dataframe(spark, edges, "graph string, x bigint, y bigint"),
        "x",
        "y",
        ["graph"],
    )
    expected = [("a", node, 100) for node in chain] + [
        ("a", node, 1) for node in [*range(1, 40), 50]
    ]
    assert_same_rows(
        collect_rows(components), [*expected, (None, 50, 50), (None, 299, 50)]
    )


def test_kd_tree_search_matches_brute_force_with_tied_distances():
    rng = np.random.default_rng(2)
    points = rng.integers(0, 6, (3000, 4)).astype(float)
    query_points = rng.integers(-1, 7, (300, 4)).astype(float)
    pairwise_distances = np.linalg.norm(query_points[:, None] - points, axis=2)
    _, indexes, distances, _ = nearest(
        points, query_points, compute_search_radii(points, query_points, 7), 7
    )
    assert np.array_equal(
        indexes, np.argsort(pairwise_distances, kind="stable")[:, :7].ravel()
    )
    assert np.allclose(distances, np.sort(pairwise_distances)[:, :7].ravel())


def test_nearest_neighbours_are_exact_across_cells_duplicates_and_small_groups(
    spark, monkeypatch
):
    # Use a small sample per tree to force multiple levels.
    monkeypatch.setattr("courtside.operators.neighbours._SAMPLES_PER_TREE", 60)
    rng = random.Random(8)
    vectors = [
        [0.5] * 3 if point_id % 3 == 0 else [rng.randrange(40) / 4 for _ in range(3)]
        for point_id in range(600)
    ]
    points = [("big", point_id, vector) for point_id, vector in enumerate(vectors)]
    points += [
        ("pair", 1, [0.0] * 3),
        ("pair", 2, [3.0, 4.0, 0.0]),
        ("alone", 1, [0.0] * 3),
    ]
    df = create_small_dataframe(
        spark, points, "group string, id bigint, position array<double>"
    )

    expected = []
    for group, point_id, vector in points:
        neighbours = sorted(
            (math.dist(vector, other_vector), other_id)
            for other_group, other_id, other_vector in points
            if other_group == group and other_id != point_id
        )
        expected += [
            (group, point_id, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(neighbours[:5], start=1)
        ]
    assert_same_rows(
        collect_rows(find_nearest_neighbours(df, 5, points_per_cell=40)), expected
    )
