"""Shard a corpus by proportional stratified interleaving, preserving its source distribution in every shard.

Rows within each source are ranked by a seeded hash. Row r of a source with n rows gets the fractional rank
(r + phase) / n, which distributes each source evenly over [0, 1). Sorting by this rank interleaves the sources
proportionally, so every contiguous range, and thus every shard and shard part, has the same source distribution.
The phase is a random offset per source that keeps small sources from clustering at the midpoint.

Only built-in Spark functions are used, and only ids and digests are shuffled until the shards are written.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.documents import (
    doc_id,
    seeded_fraction,
    get_unused_column_name,
    sanitized_text,
)
from courtside.llm.numbering import rank_by_fraction
from courtside.operators.joins import lookup_join
from courtside.sources.scratch import materialize


def assign_shards(
    docs: DataFrame, num_shards: int, *, stratum: str = "source", seed: int = 0
) -> DataFrame:
    """Return a manifest with each row's `doc_id`, `stratum`, `size`, `text_crc32`, `row_key`, `shard` and `slot`.

    Shard row counts differ by at most one, and slots are consecutive from 0. `size` is the text length in UTF-8 bytes
    plus one for a separator; null text is treated as empty. Null sources form their own stratum, and rows with null or
    duplicate ids each get a slot. Duplicate texts are assigned independently, so they spread across shards. The result
    depends on the rows and the seed, not on row order or partitioning. With fewer rows than shards, some are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    manifest = materialize(
        docs.select(
            doc_id(),
            F.col(stratum).cast("string").alias("stratum"),
            (F.octet_length(sanitized_text()).cast("bigint") + 1).alias("size"),
            F.crc32(sanitized_text().cast("binary")).alias("text_crc32"),
            _row_key(docs).alias("row_key"),
        )
    )
    random_order = seeded_fraction(seed, "doc_id", "text_crc32")
    ranked = rank_by_fraction(
        manifest, F.col("stratum"), random_order, ["row_key"], "in_stratum"
    )
    fractional_rank = (
        F.col("in_stratum.rank") + seeded_fraction(seed, "stratum")
    ) / F.col("in_stratum.total")
    with_fraction = materialize(
        ranked.select(*manifest.columns, fractional_rank.alias("fraction"))
    )

    interleaved = rank_by_fraction(
        with_fraction, F.lit(0), F.col("fraction"), ["stratum", "row_key"], "overall"
    )
    sharded = interleaved.withColumn(
        "shard", F.expr(f"int(overall.rank * {num_shards} div overall.total)")
    )
    first_rank = F.expr(f"(shard * overall.total + {num_shards - 1}) div {num_shards}")
    return sharded.select(
        *manifest.columns, "shard", (F.col("overall.rank") - first_rank).alias("slot")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    *,
    stratum: str = "source",
    seed: int = 0,
    rows_per_file: int = 100_000,
) -> None:
    """Shard the documents with `assign_shards` and write them as Parquet to `path`, which must not exist.

    Partition `shard=s/part=p` holds the p-th range of `rows_per_file` slots of shard s in order, so multiple tasks can
    write one shard. `shard`, `part` and `slot` overwrite input columns with the same names.
    """
    key_col = get_unused_column_name(docs, "row_key")
    assignments = assign_shards(docs, num_shards, stratum=stratum, seed=seed).select(
        F.col("row_key").alias(key_col),
        "shard",
        F.expr(f"slot div {rows_per_file}").alias("part"),
        "slot",
    )
    # Identical rows share a join key, so deduplicate first; joining to the assignments restores their count.
    deduplicated = (
        docs.withColumn(key_col, _row_key(docs))
        .drop("shard", "part", "slot")
        .dropDuplicates([key_col])
    )
    sharded = lookup_join(assignments, deduplicated, [key_col]).drop(key_col)
    partitioned = sharded.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    partitioned.write.parquet(path, partitionBy=["shard", "part"])


def _row_key(docs: DataFrame) -> Column:
    """Build a key shared only by identical rows. Non-text columns are hashed as JSON because Spark cannot hash maps."""
    metadata_json = F.to_json(F.struct(docs["*"]).dropFields("text"))
    return F.struct(
        doc_id(),
        F.xxhash64(F.col("text").cast("string"), metadata_json).alias("digest"),
    )
