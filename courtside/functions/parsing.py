"""Parse strings into typed values.

Each parser validates the format before casting, because Spark's casts accept values ("1e3", "NaN",
"2023-1") that are not allowed in input files. Whitespace around a number is ignored.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.arithmetic import round_half_even

# Sentinel values the feeds use for a listed player who did not play.
NO_PLAYING_TIME = ("", "0", "0:00", "PT00M00.00S")

_SPACE = r"\p{IsWhite_Space}*+"
_INTEGER = rf"{_SPACE}([+-]?\d++){_SPACE}"
_NUMBER = rf"{_SPACE}([+-]?(?:\d++\.?\d*+|\.\d++)){_SPACE}"
# Captures the digits before the decimal point or, for a number such as ".0", the zeros after it.
_WHOLE_NUMBER = rf"{_SPACE}(?:[+-]?\.(?=0++{_SPACE}\z))?([+-]?\d++)(?:\.0*+)?{_SPACE}"
_MEASUREMENT = rf"{_SPACE}([+-]?\d{{1,9}}){_SPACE}"


def _extract_and_cast(text: Column, pattern: str, sql_type: str) -> Column:
    """Cast the first capture group to `sql_type`, returning null unless the pattern matches the whole string."""
    return F.get(F.regexp_extract_all(text, F.lit(rf"(?s)\A{pattern}\z")), 0).try_cast(
        sql_type
    )


def to_number(text: Column) -> Column:
    """Parse digits with an optional sign and decimal point as a double, returning null if invalid."""
    return _extract_and_cast(text, _NUMBER, "double")


def to_whole_number(text: Column) -> Column:
    """Parse a whole number ("12", "12.0") as a bigint, returning null if it is fractional or overflows 64 bits."""
    return _extract_and_cast(text, _WHOLE_NUMBER, "bigint")


def to_date(text: Column) -> Column:
    """Parse a yyyy-mm-dd string, returning null unless it is a valid calendar date."""
    return _extract_and_cast(text, r"(?!0000)(\d{4}-\d\d-\d\d)", "date")


def to_moment(text: Column) -> Column:
    """Parse an ISO datetime without a time zone as a `timestamp_ntz`, returning null if invalid."""
    return _extract_and_cast(
        text, r"(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?)", "timestamp_ntz"
    )


# Parsers for the non-string types used in table schemas.
PARSERS = {
    "bigint": to_whole_number,
    "double": to_number,
    "date": to_date,
    "timestamp_ntz": to_moment,
}


def to_game_id(api_game_id: Column) -> Column:
    """Parse a feed's zero-padded game id as an integer, returning null for a placeholder such as "TMP001"."""
    return _extract_and_cast(api_game_id, r"(\d{1,18})", "bigint")


def to_pounds(weight: Column) -> Column:
    """Parse a weight written as an integer without units, returning null if invalid."""
    return _extract_and_cast(weight, _MEASUREMENT, "bigint")


def to_inches(height: Column) -> Column:
    """Convert a height in feet-inches format ("6-8") to inches."""
    feet = _extract_and_cast(F.substring_index(height, "-", 1), _MEASUREMENT, "bigint")
    return 12 * feet + _extract_and_cast(height, f"[^-]*+-{_MEASUREMENT}", "bigint")


def has_playing_time(minutes_text: Column) -> Column:
    """Return whether a box-score row has playing time. Any non-null value not in `NO_PLAYING_TIME` counts, even "DNP"."""
    sentinel_pattern = "|".join(map(re.escape, NO_PLAYING_TIME))
    return F.isnotnull(minutes_text) & ~minutes_text.rlike(
        rf"\A{_SPACE}(?:{sentinel_pattern}){_SPACE}\z"
    )


def to_minutes(text: Column) -> Column:
    """Parse minutes played from an ISO duration ("PT31M07.00S"), an mm:ss value ("31:07") or a plain number.

    Durations and mm:ss values are rounded to two decimal places. Missing or unparseable input returns 0, except
    that a malformed mm:ss value returns null, which causes validation to reject the stat line.
    """

    def extract_number(pattern: str) -> Column:
        return _extract_and_cast(text, pattern, "double")

    iso_seconds = F.when(
        text.contains("S"), extract_number(f"[^M]*+M{_NUMBER}S.*")
    ).otherwise(0)
    iso_minutes = extract_number(f"PT{_INTEGER}M.*") + iso_seconds / 60
    clock_minutes = (
        extract_number(f"{_INTEGER}:.*") + extract_number(f"[^:]*+:{_INTEGER}") / 60
    )
    return (
        F.when(
            text.startswith("PT") & text.contains("M"),
            F.zeroifnull(round_half_even(iso_minutes, 2)),
        )
        .when(text.contains(":"), round_half_even(clock_minutes, 2))
        .otherwise(F.zeroifnull(to_number(text)))
    )
