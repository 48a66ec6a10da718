"""Helpers that connect streams to landing folders and stores."""

import json
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courtside.schema import Table
from courtside.session import run_concurrently
from courtside.sources.filesystem import Folder, literal_path
from courtside.sources.scratch import passing_scratch
from courtside.sources.store import Draft, Store

# Keys in `Store.notes`: the last committed batch ID, the tables written by batches, and the number of state resets.
_LAST_BATCH = "last_batch"
_LIVE_TABLES = "live_tables"
_FRESH_STARTS = "fresh_starts"


def read_landing_stream(
    spark: SparkSession, folder: str, table: Table, max_bytes_per_batch: int = 2**36
) -> DataFrame:
    """Stream Parquet files from a landing folder using the table's declared schema."""
    return (
        spark.readStream.schema(table.schema)
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .parquet(folder)
    )


def publish_batches(
    stream: DataFrame, root: str, process_batch: Callable[[DataFrame, Draft], object]
) -> DataStreamWriter:
    """Return an unstarted writer that applies each micro-batch to the store at `root` exactly once.

    A batch's changes and its ID are committed atomically, so a committed batch that Spark retries after a restart
    is not applied again. The checkpoint is kept inside the store because the two must stay in sync.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, root)
        if batch_id <= store.notes.get(_LAST_BATCH, -1):
            # The batch must still run, or its stateful operators would not save their state.
            batch_df.write.format("noop").mode("append").save()
            return
        try:
            with passing_scratch(), store.publishing() as draft:
                process_batch(batch_df.persist(), draft)
                written_tables = {
                    name for name in draft if draft.folders(name) != store.folders(name)
                }
                draft.notes[_LIVE_TABLES] = sorted(
                    written_tables.union(store.notes.get(_LIVE_TABLES, []))
                )
                draft.notes[_LAST_BATCH] = batch_id
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.outputMode("update").foreachBatch(publish_batch)
    return writer.option(
        "checkpointLocation",
        _get_job_folder(Store(stream.sparkSession, root), "_checkpoint"),
    )


def reset_stream_state(store: Store) -> None:
    """Reset the store's job by dropping its live tables and switching to a new checkpoint. No files are deleted."""
    with store.publishing() as draft:
        for name in draft.notes.pop(_LIVE_TABLES, []):
            draft.drop(name)
        draft.notes.pop(_LAST_BATCH, None)
        draft.notes[_FRESH_STARTS] = store.notes.get(_FRESH_STARTS, 0) + 1


def replay(
    rows: DataFrame,
    table: Table,
    arrival_col: str,
    job: Callable[[DataFrame, str], DataStreamWriter],
    destination: str | None = None,
    num_chunks: int = 3,
    fixed_tables: Sequence[DataFrame] = (),
) -> Store:
    """Backfill a live table by running its streaming `job` over `rows` in `arrival_col` order.

    The rows are written to `<destination>/replayed` in chunks. After each chunk, the job resumes from its checkpoint,
    processes the available data and stops, as it would under a scheduler.

    Replaying into the same destination gives the same result as a fresh replay. Rows not yet written, because they
    are new or the last replay was interrupted, are added as another chunk. If rows have been deleted, or one of the
    static lookup tables in `fixed_tables` has changed, the stored state is stale and the job restarts from scratch.
    """
    spark = rows.sparkSession
    store = Store(spark, destination)
    fingerprints = json.dumps(
        run_concurrently(spark, _compute_fingerprint, fixed_tables)
    )
    landing = Folder(spark, _get_job_folder(store, "replayed"))

    def read_chunks() -> DataFrame:
        return spark.read.schema(table.schema).parquet(
            f"{literal_path(landing.path)}/instalment-*"
        )

    def write_chunk(chunk_df: DataFrame) -> None:
        with landing.creating(
            f"instalment-{len(landing.names('instalment-*'))}"
        ) as path:
            chunk_df.write.parquet(path)

    def process_available() -> None:
        stream = read_landing_stream(
            spark, f"{literal_path(landing.path)}/instalment-*", table
        )
        job(stream, store.root).trigger(availableNow=True).start().awaitTermination()

    if landing.contains("fixed.json"):
        if (
            landing.contains("instalment-0")
            and landing.read_text("fixed.json") == fingerprints
            and _is_subset(read_chunks(), rows)
        ):
            if not _is_subset(rows, read_chunks()):
                write_chunk(rows.exceptAll(read_chunks()))
            process_available()
            return Store(spark, store.root)
        reset_stream_state(store)
        landing = Folder(spark, _get_job_folder(store, "replayed"))

    landing.create_text("fixed.json", fingerprints)
    quantiles = [i / num_chunks for i in range(1, num_chunks)]
    (bounds,) = rows.agg(
        F.percentile_approx(arrival_col, quantiles, accuracy=100).cast("array<string>")
    ).first()
    bounds = [F.lit(bound).cast(table.types[arrival_col]) for bound in bounds or []]
    cutoff_filters = [
        F.lit(False),
        *(F.isnull(arrival_col) | (F.col(arrival_col) <= bound) for bound in bounds),
        F.lit(True),
    ]
    for previous, current in pairwise(cutoff_filters):
        write_chunk(rows.filter(current & ~previous))
        process_available()
    return Store(spark, store.root)


def _get_job_folder(store: Store, name: str) -> str:
    reset_count = store.notes.get(_FRESH_STARTS)
    return (
        f"{store.root}/{name}-{reset_count}" if reset_count else f"{store.root}/{name}"
    )


def _is_subset(candidate_rows: DataFrame, rows: DataFrame) -> bool:
    return not candidate_rows.exceptAll(rows).take(1)


def _compute_fingerprint(rows: DataFrame) -> str:
    return str(
        rows.agg(
            F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20, 0)"))
        ).first()[0]
    )
