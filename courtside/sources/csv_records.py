"""A lossless, splittable reader for CSV records.

Spark's CSV reader can be lossless or splittable but not both, and it assumes one line ending per file. This module
reads files as lines in ordinary input splits. A split may start inside a quoted field, so its records are numbered
for both initial quote states; one summary row per split then resolves the actual state and the record offset.
Record text is shuffled only for multiline records.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.text import ends_in_open_quote
from courtside.operators.joins import lookup_join
from courtside.operators.ranking import get_latest_records
from courtside.sources.filesystem import literal_path
from courtside.sources.scratch import materialize

_SPLIT_KEY = ("file", "split")
# Whether a position in a file is outside (0) or inside (1) a quoted field.
_QUOTE_STATES = (0, 1)


def read_records(spark: SparkSession, *paths: str, matching: str = "") -> DataFrame:
    """Read `file`, `record_no` and `record_text` from files at or under `paths` whose URI matches the regex `matching`.

    A byte order mark is dropped. Outside quotes, any mix of CRLF, LF and CR terminates records and empty lines are
    skipped; inside quotes every character is preserved. The header is record 0.
    """
    text_df = spark.read.text(
        list(map(literal_path, paths)), lineSep="\n", recursiveFileLookup=True
    )
    rows = text_df.filter(F.col("_metadata.file_path").rlike(matching)).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.regexp_extract_all(
            F.concat("value", F.lit("\n")), F.lit(r"[^\r]*+\r\n?+|[^\r]++"), 0
        ).alias("lines"),
    )
    lines = rows.select(*_SPLIT_KEY, "row", F.posexplode("lines").alias("part", "line"))
    lines = materialize(_with_candidate_quote_states(lines), compression="zstd")

    def advance_state(acc: Column, candidates: Column) -> Column:
        return _build_parser_state(
            candidates[acc.inside].inside, acc.records + candidates[acc.inside].records
        )

    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_state = F.aggregate(
        F.collect_list("cases").over(preceding_splits),
        _build_parser_state(F.lit(0), F.lit(0)),
        advance_state,
    )
    split_ends = get_latest_records(
        lines.filter("may_end_split"), _SPLIT_KEY, "row", "part"
    )
    split_starts = materialize(
        split_ends.select(*_SPLIT_KEY, start_state.alias("start"))
    )
    line_state = F.col("cases")[F.col("start.inside")]
    numbered_lines = lookup_join(lines, split_starts, _SPLIT_KEY).withColumn(
        "record_no", F.col("start.records") + line_state.records - 1
    )

    is_multiline = (line_state.was_inside == 1) | (line_state.inside == 1)
    fragments = F.sort_array(F.collect_list(F.struct("split", "row", "part", "line")))
    reassembled = (
        numbered_lines.filter(is_multiline)
        .groupBy("file", "record_no")
        .agg(F.array_join(fragments.line, "").alias("line"))
    )
    records = (
        numbered_lines.filter(~is_multiline & ~_is_empty_line())
        .select(*reassembled.columns)
        .union(reassembled)
    )
    return records.select(
        "file", "record_no", F.rtrim("line", F.lit("\r\n")).alias("record_text")
    )


def _with_candidate_quote_states(lines: DataFrame) -> DataFrame:
    """Add `cases`: per initial split state, the quote state before and after each line and the running record count.

    Lines are already ordered within the task that reads a split, so state is tracked there, batch by batch.
    `may_end_split` flags a split's last line in each batch.
    """
    line, input_columns = F.col("line"), lines.columns
    flag_exprs = {
        "from_outside": line.contains('"') & ends_in_open_quote(line),
        "from_inside": ~line.contains('"')
        | ends_in_open_quote(F.concat(F.lit('"'), line)),
        "filled": ~_is_empty_line(),
    }
    state_columns = [
        f"{field}_{state}"
        for state in _QUOTE_STATES
        for field in ("inside", "records", "was_inside")
    ]

    def scan_quote_states(
        initial_state: int, record_count: int, flags: np.ndarray
    ) -> list[np.ndarray]:
        # Each line preserves the quote state, toggles it, or resets it to a value independent of the previous state.
        from_outside, from_inside, is_non_empty = flags
        toggles = np.cumsum(from_outside > from_inside)
        last_reset = np.maximum.accumulate(
            np.where(from_outside == from_inside, np.arange(len(toggles)), -1)
        )
        state_after = (
            np.where(
                last_reset < 0, initial_state, (from_outside + toggles)[last_reset]
            )
            + toggles
        ) % 2
        state_before = np.append(initial_state, state_after[:-1])
        return [
            state_after,
            record_count + np.cumsum(is_non_empty * (1 - state_before)),
            state_before,
        ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split = parser_states = None
        for batch in filter(len, batches):
            flags = np.array(
                [batch[name].to_numpy(zero_copy_only=False) for name in flag_names]
            )
            file_ids = batch["file"].dictionary_encode().indices.to_numpy()
            splits = batch["split"].to_numpy()
            is_last = np.append((np.diff(file_ids) != 0) | (np.diff(splits) != 0), True)
            candidates = np.empty((len(_QUOTE_STATES), 3, len(batch)), np.int64)
            for start, end in pairwise([0, *np.flatnonzero(is_last) + 1]):
                if (
                    split_key := (batch["file"][start].as_py(), splits[start])
                ) != current_split:
                    current_split, parser_states = split_key, [
                        (state, 0) for state in _QUOTE_STATES
                    ]
                candidates[:, :, start:end] = [
                    scan_quote_states(*parser_state, flags[:, start:end])
                    for parser_state in parser_states
                ]
                parser_states = candidates[:, :2, end - 1]
            columns = [
                *batch.select(input_columns).columns,
                *map(pa.array, [*candidates.reshape(len(state_columns), -1), is_last]),
            ]
            yield pa.record_batch(
                columns, [*input_columns, *state_columns, "may_end_split"]
            )

    def build_candidate(state: int) -> Column:
        parser_state = _build_parser_state(
            F.col(f"inside_{state}"), F.col(f"records_{state}")
        )
        return parser_state.withField("was_inside", F.col(f"was_inside_{state}"))

    flag_names = list(flag_exprs)
    output_dtypes = [
        *lines.dtypes,
        *((name, "bigint") for name in state_columns),
        ("may_end_split", "boolean"),
    ]
    scanned_lines = lines.withColumns(flag_exprs).mapInArrow(
        process_batches, ", ".join(map(" ".join, output_dtypes))
    )
    return scanned_lines.select(
        *input_columns,
        F.array(*map(build_candidate, _QUOTE_STATES)).alias("cases"),
        "may_end_split",
    )


def _build_parser_state(in_quotes: Column, record_count: Column) -> Column:
    return F.struct(
        in_quotes.cast("int").alias("inside"),
        record_count.cast("bigint").alias("records"),
    )


def _is_empty_line() -> Column:
    return F.col("line").isin("\n", "\r", "\r\n")
