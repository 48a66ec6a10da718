"""Column expressions shared by all operators. A document is any row with `doc_id` and `text` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by an empty string and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def split_on_whitespace(text: Column) -> Column:
    """Split text into words on ASCII whitespace, normalized to spaces because splitting on one literal is faster."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def document_key() -> Column:
    """Return a join key that matches results to their source rows, even if ids are null or reused for different texts.

    Both fields are nullable, matching their schema once stored, so joins avoid a cast that would force a shuffle.
    """
    text_hash = F.when(F.isnotnull("text"), F.xxhash64(F.col("text").cast("string")))
    return F.struct(doc_id(), text_hash.alias("text_hash"))


def seeded_fraction(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def replace_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace `text` where `new_text` is not null, and update `n_chars` if that column exists."""
    updates = {"text": F.coalesce(new_text, F.col("text"))}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length(new_text).cast("bigint"), F.col("n_chars").try_cast("bigint")
        )
    return docs.withColumns(updates)
