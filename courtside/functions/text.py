"""String helpers for formatting names, dates and numbers and for parsing CSV records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching iterative, so a long quoted field cannot overflow the stack.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CSV_FIELD = rf'\G,((?:"{_QUOTED_TEXT}"?+)?+[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)'
_OPEN_QUOTE = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'
# Enough decimal places for the smallest double.
_FULL_PRECISION_FORMAT = "0.0" + "#" * 330


def display_name() -> Column:
    """Concatenate `first_name` and `last_name` with a space, returning null if either is null."""
    return F.concat("first_name", F.lit(" "), "last_name")


def split_name(full_name: Column) -> tuple[Column, Column]:
    """Split a name into its first word and the remaining words joined by single spaces. Both are null for a blank name."""
    words = F.regexp_extract_all(full_name, F.lit(r"\P{IsWhite_Space}+"), 0)
    last_name = F.when(
        F.size(words) > 0, F.array_join(F.slice(words, 2, F.size(words)), " ")
    )
    return F.get(words, 0), last_name


def name_key(name: Column) -> Column:
    """Normalize a name for matching by lowercasing it and collapsing and trimming whitespace."""
    return F.trim(F.regexp_replace(F.lower(name), r"[ \t\r\n]+", " "))


def format_date_or_tbd(date: Column) -> Column:
    """Format a date as yyyy-mm-dd, or return "TBD" if it is null."""
    return F.coalesce(date.cast("string"), F.lit("TBD"))


def format_plain_decimal(number: Column) -> Column:
    """Format a double at full precision without the scientific notation Spark uses for values such as 0.0005."""
    text = number.cast("string")
    return F.when(
        text.contains("E"),
        F.call_function("format_number", number, F.lit(_FULL_PRECISION_FORMAT)),
    ).otherwise(text)


def csv_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them, preserving all other characters.

    `from_csv` is unsuitable because it binds a fixed schema by position, whereas each input file has its own header.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CSV_FIELD), 1)
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def ends_in_open_quote(record: Column) -> Column:
    """Return whether a partial CSV record ends inside a quoted field. A mid-field quote, as in 6'9", is a literal."""
    return record.rlike(_OPEN_QUOTE)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    after_closing_quote = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(
        field.startswith('"'), F.concat(unescaped, after_closing_quote)
    ).otherwise(field)
