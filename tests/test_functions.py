import csv
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtside.functions import arithmetic, parsing, text
from courtside.operators.frames import create_small_dataframe
from tests.awkward_league import format_csv_record
from tests.support import collect_rows


def apply_column_function(spark, function, values, sql_type="string"):
    df = create_small_dataframe(
        spark, [[value] for value in values], f"value {sql_type}"
    )
    return [
        result
        for (result,) in collect_rows(
            df.select(function(F.col("value")).alias("result"))
        )
    ]


# The malformed inputs are synthetic.
EXAMPLES = {
    parsing.to_minutes: {
        "27:36": 27.6,
        "PT18M50.00S": 18.83,
        "12.3456": 12.3456,
        "PT34M": 34.0,
        "\t9:45 ": 9.75,
        "00:00": 0.0,
        "DNP": 0.0,
        "1e3": 0.0,
        "PT45S": 0.0,
        "PT1H05M00S": 0.0,
        " PT18M50.00S": 0.0,
        None: 0.0,
        "23.0:24": None,
        "1:02:03": None,
    },
    parsing.has_playing_time: {
        **dict.fromkeys([None, "", " \t", "0", " 0:00\n", "PT00M00.00S"], False),
        **dict.fromkeys(["9:45", "00:00", "0.0", "DNP", "PT00M00x00S"], True),
    },
    parsing.to_inches: {
        "6-8": 80,
        " 7 - 0": 84,
        **dict.fromkeys(["6", "6-", "6-8-1", "-6-8", "6'8\"", None]),
    },
    parsing.to_pounds: {
        "210": 210,
        " +210 ": 210,
        **dict.fromkeys(["", "210.5", "210 lbs", "1234567890", None]),
    },
    parsing.to_whole_number: {
        " 12 ": 12,
        "12.0": 12,
        "-012.": -12,
        "-.00": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.0": -(2**63),
        **dict.fromkeys(
            ["7.5", "9223372036854775808", "1e3", "١٢", ".", "+", " ", "1 2", "12L"]
        ),
    },
    parsing.to_number: {
        ".5": 0.5,
        "+5.": 5.0,
        " -1.25\t": -1.25,
        **dict.fromkeys(["NaN", "inf", "1e3", "1d", "."]),
    },
    parsing.to_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-2-9",
                "2024-02-29\n",
                " 2024-02-29",
                "0000-01-01",
                "TBD",
            ]
        ),
    },
    parsing.to_game_id: {
        "0042": 42,
        **dict.fromkeys(["TMP42", "1" * 19, " 42", "+42", ""]),
    },
    text.name_key: {" ÁNA \t de\nLa ": "ána de la", "a b": "a b"},
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_text_functions_return_expected_values(spark, function):
    examples = EXAMPLES[function]
    assert (
        dict(zip(examples, apply_column_function(spark, function, examples)))
        == examples
    )


def test_split_name_handles_any_whitespace(spark):
    names = ["Ana de  la Cruz ", "Solo", " \t", None]
    parts = apply_column_function(
        spark, lambda name: F.array(*text.split_name(name)), names
    )
    assert parts == [["Ana", "de la Cruz"], ["Solo", ""], [None, None], [None, None]]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('ab ,"\\\r\né𝄞', max_size=6), min_size=1, max_size=5),
        min_size=30,
        max_size=40,
    )
)
def test_csv_fields_round_trips_minimal_and_full_quoting(spark, records):
    serialized_records = [
        format_csv_record(fields, quoting)
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        for fields in records
    ]
    assert (
        apply_column_function(spark, text.csv_fields, serialized_records) == records * 2
    )


def test_csv_fields_handles_malformed_and_very_long_records(spark):
    long_text = 'a"' * 200_000
    records = ["5'9\",x", '"a"b,c', '"open,end', format_csv_record([long_text, "x"])]
    assert apply_column_function(spark, text.csv_fields, records) == [
        ["5'9\"", "x"],
        ["ab", "c"],
        ["open,end"],
        [long_text, "x"],
    ]


def test_feed_values_truncate_toward_zero_and_missing_counts_default_to_zero(spark):
    values = [2.9, -2.9, float("nan"), None]
    assert apply_column_function(spark, arithmetic.truncated, values, "double") == [
        2,
        -2,
        None,
        None,
    ]
    assert apply_column_function(spark, arithmetic.count_or_zero, values, "double") == [
        2,
        -2,
        0,
        0,
    ]


def test_doubles_round_half_to_even_without_negative_zero(spark):
    rounded = apply_column_function(
        spark,
        lambda value: arithmetic.round_half_even(value, 2),
        [0.125, 0.375, -0.001],
        "double",
    )
    assert list(map(repr, rounded)) == ["0.12", "0.38", "0.0"]


def test_exact_ratio_rounds_without_floating_point_error(spark):
    def compute_rounded_mean(count):
        return F.round(arithmetic.exact_ratio(F.lit(201), count), 2).cast("double")

    assert apply_column_function(
        spark, compute_rounded_mean, [200, -200, 0], "bigint"
    ) == [1.01, -1.01, None]


def test_microseconds_ignores_session_dst_transition(spark):
    timestamps = [
        datetime(2024, 3, 10, 1, 30),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 3, 30, 0, 1),
    ]
    first, second, third = apply_column_function(
        spark, arithmetic.microseconds, timestamps, "timestamp_ntz"
    )
    assert (second - first, third - second) == (3_600_000_000, 3_600_000_001)
