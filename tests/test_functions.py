"""Edge-case tests for column expressions. The malformed strings are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from hourloom.cli import instant
from hourloom.functions import geo, text, times, values
from hourloom.functions.times import LOCAL_TZ, UTC
from tests.support import make_df

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def apply(spark):
    """Evaluate an expression on the column `x` for each of the inputs."""

    def evaluate(expression, data_type, inputs):
        df = make_df(spark, f"x {data_type}", [(item,) for item in inputs])
        return df.select(expression.alias("y")).toArrow()["y"].to_pylist()

    return evaluate


def test_equivalent_strings_parse_to_same_timestamp(apply):
    inputs = [
        "2024-03-10 05:30:00",
        "2024-03-10T05:30:00Z",
        "2024-03-10 12:30:00+07:00",
        "2024-03-10T02:00:00-03:30",
    ]
    assert set(apply(times.parse_timestamp("x"), "string", inputs)) == {
        instant("2024-03-10 05:30")
    }


def test_default_timezone_applies_only_to_naive_timestamps(apply):
    parsed = apply(
        times.parse_timestamp("x", LOCAL_TZ),
        "string",
        ["2025-01-01 07:00:00", "2025-01-01 07:00:00Z"],
    )
    assert parsed == [instant("2025-01-01 00:00"), instant("2025-01-01 07:00")]


def test_invalid_or_unsupported_timestamps_parse_to_null(apply):
    invalid = [
        None,
        "",
        "2025-01-01",
        "2025-1-1 0:00:00",
        "2023-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 00:00:00.1",
        "2025-01-01 00:00:00\n",
        "2025-01-01 00:00:00 UTC",
    ]
    assert set(apply(times.parse_timestamp("x"), "string", invalid)) == {None}


def test_formatted_timestamp_includes_fractional_seconds_only_when_nonzero(apply):
    # The first value's local time falls in a DST gap in the test session's time zone.
    timestamps = [instant("2024-03-09 19:30"), instant("1969-12-31 16:59:59.25"), None]
    assert apply(times.time_text("x", LOCAL_TZ), "timestamp", timestamps) == [
        "2024-03-10 02:30:00+07:00",
        "1969-12-31 23:59:59.25+07:00",
        None,
    ]


def test_local_date_rolls_over_at_1700_utc(apply):
    timestamps = [instant("2024-12-31 16:59:59.999999"), instant("2024-12-31 17:00")]
    assert apply(times.to_local_date("x", LOCAL_TZ), "timestamp", timestamps) == [
        date(2024, 12, 31),
        date(2025, 1, 1),
    ]
    assert apply(times.hour_of_day("x", LOCAL_TZ), "timestamp", timestamps) == [23, 0]
    midnights = apply(
        times.time_bucket_start("x", times.SECONDS_PER_DAY, LOCAL_TZ),
        "timestamp",
        timestamps,
    )
    assert midnights == [instant("2024-12-30 17:00"), instant("2024-12-31 17:00")]


def test_pre_epoch_timestamps_round_down(apply):
    timestamps = [instant("1969-12-31 23:59:59.5")]
    assert apply(times.to_local_date("x", UTC), "timestamp", timestamps) == [
        date(1969, 12, 31)
    ]
    assert apply(
        times.time_bucket_start("x", times.SECONDS_PER_HOUR), "timestamp", timestamps
    ) == [instant("1969-12-31 23:00")]


def test_nan_is_not_a_valid_concentration(apply):
    validity = apply(
        values.is_valid_concentration("x"),
        "double",
        [0.0, 3.5, -0.1, -999.0, NAN, None],
    )
    assert validity == [True, True, False, False, False, None]


def test_only_plain_numbers_are_parsed(apply):
    inputs = ["1.5", " -2e1 ", ".5", "", "NaN", "n/a", "12f", "0x1p3", None]
    assert (
        apply(values.parse_number(col("x")), "string", inputs)
        == [1.5, -20, 0.5] + [None] * 6
    )


def test_format_decimal_preserves_null_and_handles_large_values(apply):
    inputs = [0.0, 1e-9, 12.3456789, 1e33, INFINITY, None]
    assert apply(values.format_decimal(col("x"), 6), "double", inputs) == [
        "0.000000",
        "0.000000",
        "12.345679",
        f"1{'0' * 33}.000000",
        "Infinity",
        None,
    ]


def test_piecewise_linear_clamps_outside_breakpoints(apply):
    curve = values.piecewise_linear(col("x"), [(0, 0), (10, 50), (20, 60)])
    assert apply(curve, "double", [-1.0, 5.0, 10.0, 15.0, 99.0, None]) == [
        0,
        25,
        50,
        55,
        60,
        None,
    ]


def test_slugify_keeps_unicode_letters_but_not_combining_marks(apply):
    inputs = ["  Cầu Giấy_(2)_VN", "Жолвек-X", "e\u0301cole", "__"]
    assert apply(text.slugify(col("x")), "string", inputs) == [
        "cầu_giấy_2_vn",
        "жолвек_x",
        "e_cole",
        "",
    ]


def test_lines_split_on_lf_or_crlf_but_not_bare_cr(apply):
    contents = ["\ufeffa,b\r\n1\r\n\r\n2\r3\n4", "\nx", "a"]
    assert apply(text.first_line("x"), "string", contents) == ["a,b", "", "a"]
    assert apply(text.lines_after_first("x"), "string", contents) == [
        ["1", "2\r3", "4"],
        ["x"],
        None,
    ]


def test_is_json_rejects_malformed_input(apply):
    invalid = [
        None,
        "",
        '{"a": [1]',
        '{"a": 1} x',
        '{"a": 1}]',
        "{}, {}",
        "<html>",
        "1,2]",
    ]
    invalid += ["{'a': 1}", '{"a": "\n"}', '{"a": NaN}']
    validity = apply(text.is_json("x"), "string", ['{"a": 1}\n', "[]", *invalid])
    assert validity == [True] * 2 + [False] * len(invalid)


@pytest.mark.parametrize(
    ("place", "other", "degrees"),
    [
        ((0, 179.5), (0, -179.5), 1),
        ((89, 10), (89, -170), 2),
        ((12, 34), (-12, -146), 180),
        ((5, 5), (5, 5), 0),
    ],
)
def test_great_circle_distance_handles_edge_cases(spark, place, other, degrees):
    distance = (
        spark.range(1).select(geo.distance_km(*map(lit, place + other))).first()[0]
    )
    assert distance == pytest.approx(math.radians(degrees) * geo.EARTH_RADIUS_KM)
