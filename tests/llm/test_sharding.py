"""Tests for stratified sharding and the underlying ranking."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from courtside.llm.numbering import rank_by_fraction
from courtside.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, make_edge_case_rows, with_colliding_columns
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("many_slices")

SOURCES = ["hot"] * 600 + ["books"] * 250 + ["code"] * 90 + ["rare"] * 9
ROWS = [
    (-n, f"text {n % 50}", None, source) for n, source in enumerate(SOURCES)
] + make_edge_case_rows()


def test_ranks_are_contiguous_and_ordered_within_each_group(spark):
    df = spark.range(500).withColumns(
        {"cell": F.nullif(F.col("id") % 3, F.lit(2)), "turn": F.col("id") % 101 / 100}
    )
    ranked_df = rank_by_fraction(
        df, F.col("cell"), F.col("turn"), ["id"], "place"
    ).select("id", "place.*")
    groups = [
        sorted(range(remainder, 500, 3), key=lambda n: (n % 101, n))
        for remainder in range(3)
    ]
    assert_same_rows(
        collect_rows(ranked_df),
        [(n, rank, len(group)) for group in groups for rank, n in enumerate(group)],
    )


def test_shards_are_balanced_and_preserve_source_distribution(spark):
    assignments = sorted(
        collect_rows(
            assign_shards(documents(spark, ROWS), 7), "shard", "slot", "stratum"
        )
    )
    source_counts = Counter(source for _, _, source in assignments)
    assert source_counts == Counter(SOURCES + [None] * len(make_edge_case_rows()))
    for shard in range(7):
        shard_rows = [row for row in assignments if row[0] == shard]
        assert [slot for _, slot, _ in shard_rows] == list(range(len(shard_rows)))
        assert len(shard_rows) - len(ROWS) // 7 in (0, 1)
        for subset in (shard_rows, shard_rows[: len(shard_rows) // 2]):
            subset_counts = Counter(source for _, _, source in subset)
            assert all(
                abs(subset_counts[source] - count * len(subset) / len(ROWS)) < 3
                for source, count in source_counts.items()
            )


def test_assignment_depends_on_seed_not_row_order_or_partitioning(spark):
    def get_assignments(rows, num_partitions, seed):
        return set(
            collect_rows(
                assign_shards(documents(spark, rows, num_partitions), 4, seed=seed),
                "doc_id",
                "shard",
                "slot",
            )
        )

    baseline = get_assignments(ROWS, 5, seed=1)
    assert baseline == get_assignments(ROWS[::-1], 1, seed=1)
    assert len(baseline & get_assignments(ROWS, 5, seed=2)) < 20


def test_fewer_rows_than_shards(spark):
    sharded_df = assign_shards(documents(spark, [(1, None), (2, "é")]), 16)
    assert sorted(collect_rows(sharded_df, "doc_id", "size", "text_crc32", "slot")) == [
        (1, 1, 0, 0),
        (2, 3, 235179326, 0),
    ]


def test_write_shards_preserves_rows_and_assignments(spark, tmp_path):
    docs_df = with_colliding_columns(
        documents(spark, [*ROWS, (-1, "text 1", "another language", "hot")])
    )
    write_shards(docs_df, str(tmp_path / "shards"), 3, rows_per_file=200)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert len(written_df.inputFiles()) == 6
    assert_same_rows(collect_rows(written_df, *docs_df.columns), collect_rows(docs_df))
    assignment_columns = ("doc_id", "shard", "slot")
    assert_same_rows(
        collect_rows(written_df, *assignment_columns),
        collect_rows(assign_shards(docs_df, 3), *assignment_columns),
    )
