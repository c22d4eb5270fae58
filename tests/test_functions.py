import json
from datetime import date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.functions.canonical_json import canonical_json
from matchmill.functions.json_values import parse_json_strict, cast_variant_strict
from matchmill.functions.measures import short_id, two_decimals
from matchmill.functions.regions import region_of
from matchmill.functions.times import instant_of, start_of_week, utc_day


def assert_maps(spark, transform, expected):
    input_df = spark.createDataFrame(pa.table({"x": list(expected)}))
    outputs = input_df.select(transform(F.col("x"))).toArrow().column(0).to_pylist()
    tz_naive_outputs = [
        value.replace(tzinfo=None) if isinstance(value, datetime) else value
        for value in outputs
    ]
    assert dict(zip(expected, tz_naive_outputs)) == expected


def test_two_decimals_scales_then_rounds_half_away_from_zero(spark):
    assert_maps(
        spark, two_decimals, {201 / 200: 1.0, 1 / 8: 0.13, -1 / 8: -0.13, None: None}
    )


def test_region_matches_full_prefix_case_insensitively(spark):
    known_regions = {
        "jp1_3": "Japan",
        "EUW1": "Europe",
        "eUw1_1_2": "Europe",
        "Na1_": "North America",
    }
    assert_maps(
        spark,
        region_of,
        known_regions
        | dict.fromkeys(["KR_4", "", None, "EUW10_1", " NA1_1", "_JP1"], "Other"),
    )


def test_epoch_unit_is_detected_and_out_of_range_values_are_null(spark):
    expected = {
        0: datetime(1970, 1, 1),
        1704153599: datetime(2024, 1, 1, 23, 59, 59),
        10**12 + 1: datetime(2001, 9, 9, 1, 46, 40, 1000),
        253402300799999: datetime(9999, 12, 31, 23, 59, 59, 999000),
        -62135596800: datetime(1, 1, 1),
    }
    assert_maps(
        spark,
        instant_of,
        expected
        | dict.fromkeys([10**12, 253402300800000, -62135596801, 2**63 - 1, None]),
    )


def test_weeks_begin_on_monday_in_utc(spark):
    expected = {
        1740959999: date(2025, 2, 24),
        1740960000: date(2025, 3, 3),
        -1: date(1969, 12, 29),
    }
    assert_maps(
        spark, lambda epoch: start_of_week(utc_day(instant_of(epoch))), expected
    )


def test_short_id_always_appends_ellipsis(spark):
    assert_maps(
        spark, short_id, {"p1": "p1...", "😀" * 13: "😀" * 12 + "...", None: None}
    )


@pytest.mark.parametrize(
    ("sql_type", "accepted"),
    [
        ("bigint", {"4": 4, " -4\n": -4}),
        ("string", {'"4"': "4", '"true"': "true"}),
        ("boolean", {"true": True}),
    ],
)
def test_strict_cast_accepts_only_matching_json_types(spark, sql_type, accepted):
    json_strings = [
        "4",
        " -4\n",
        '"4"',
        "4.0",
        "4e0",
        "true",
        '"true"',
        "null",
        "[4]",
        "4 4",
        "4}",
        str(2**63),
        "",
        None,
    ]
    assert_maps(
        spark,
        lambda json_col: cast_variant_strict(parse_json_strict(json_col), sql_type),
        dict.fromkeys(json_strings) | accepted,
    )


_TEXT_STRATEGY = st.none() | st.text() | st.text('\\u001F"[]{},: \x1f\x0b\n')
_STRUCT_STRATEGY = st.none() | st.fixed_dictionaries(
    {
        "words": st.none() | st.lists(_TEXT_STRATEGY, max_size=3),
        "by.name": st.none()
        | st.dictionaries(
            st.text(max_size=3), st.none() | st.integers(-9, 2**62), max_size=4
        ),
        "Flag": st.none() | st.booleans(),
    }
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(_STRUCT_STRATEGY, min_size=10, max_size=30))
def test_canonical_json_matches_json_dumps_with_sorted_keys(spark, values):
    schema = "cell struct<words: array<string>, `by.name`: map<string, bigint>, Flag: boolean>"
    json_rows = canonical_json(
        spark.createDataFrame([(value,) for value in values], schema)
    ).collect()
    assert json_rows == [
        (value and json.dumps(value, sort_keys=True, ensure_ascii=False),)
        for value in values
    ]


@pytest.mark.parametrize(
    ("value", "error"),
    [
        (0, ValueError),
        (-1, ValueError),
        ("5", TypeError),
        (2.0, TypeError),
        (True, TypeError),
    ],
)
def test_counts_must_be_positive_integers(value, error):
    with pytest.raises(error, match="top_n"):
        validate_positive_ints(bins=1, top_n=value)
