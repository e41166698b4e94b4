"""Time-bucketed series operators, checked against plain Python loops over each full series."""

import random
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col

from hourloom.operators import series
from tests.support import HOUR, make_df, hour, collect_tuples

SCHEMA = "key int, datetime timestamp, value double"


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    """Series that start before 1970 or at midnight, with long gaps and long constant runs."""
    rng, rows = random.Random(3), [(0, hour(5), 1.0)]
    for key, offset in ((1, -482_200), (2, 0)):
        value = 1.0
        for _ in range(400):
            rows.append((key, hour(offset), value))
            offset += rng.choice([1] * 40 + [0.25, 2, 3, 24, 100])
            value = rng.choice([value] * 25 + [1.0, 2.0, None])
    return rows + [(3, hour(offset), 1.0) for offset in range(100)]


def test_pair_consecutive_points(spark, points):
    expected = [(a[0], a[1], b[1], a[2]) for a, b in pairwise(points) if a[0] == b[0]]
    pairs_df = series.pair_consecutive_points(
        make_df(spark, SCHEMA, points), ["key"], ["value"]
    )
    flat_df = pairs_df.selectExpr(
        "key", "before.datetime AS a", "after.datetime AS b", "before.value"
    )
    assert collect_tuples(flat_df) == expected


@pytest.mark.parametrize("min_points", [1, 6])
def test_find_runs(spark, points, min_points):
    runs = [[points[0]]]
    for previous, current in pairwise(points):
        same_key_and_value = (
            previous[0] == current[0]
            and previous[2] == current[2]
            and current[2] is not None
        )
        if same_key_and_value and current[1] - previous[1] <= 2 * HOUR:
            runs[-1].append(current)
        else:
            runs.append([current])
    expected = [
        (run[0][0], run[0][1], run[-1][1], len(run))
        for run in runs
        if len(run) >= min_points and run[0][2] is not None
    ]
    assert any(end - start > 48 * HOUR for _, start, end, _ in expected)
    has_min_points = col("n_points") >= min_points
    runs_df = series.find_runs(
        make_df(spark, SCHEMA, points), ["key"], col("value"), 2, has_min_points
    )
    assert (
        collect_tuples(runs_df, "key", "run_start", "run_end", "n_points") == expected
    )


def test_brief_value_change_within_time_bucket_ends_run(spark):
    rows = [
        (1, hour(index / 4), value)
        for index, value in enumerate([1.0, 1.0, 2.0, 1.0, 1.0])
    ]
    runs_df = series.find_runs(
        make_df(spark, SCHEMA, rows), ["key"], col("value"), 2, col("n_points") > 1
    )
    assert collect_tuples(runs_df, "run_start", "n_points") == [
        (hour(0), 2),
        (hour(0.75), 2),
    ]


def test_trailing_means_keep_precision_after_extreme_values(spark, points):
    extreme_values = [1e36, 0.1, 0.2, 2e6, 3e38, float("inf"), 0.3, 0.4, 2e6, 0.5]
    rows = points + [
        (4, hour(3 * index), value) for index, value in enumerate(extreme_values)
    ]
    windows = [
        [
            v
            for k, t, v in rows
            if k == key and time - 5 * HOUR < t <= time and v is not None
        ]
        for key, time, _ in rows
    ]
    actual = collect_tuples(
        series.with_trailing_means(make_df(spark, SCHEMA, rows), ["key"], {"value": 5})
    )
    assert [row[3] for row in actual] == [len(values) for values in windows]
    expected_means = [
        sum(values) / len(values) if values else None for values in windows
    ]
    assert [row[4] for row in actual] == pytest.approx(expected_means)


def test_as_of_join_matches_latest_report_within_tolerance(spark, points):
    times = {
        key: [row[1] for row in rows]
        for key, rows in groupby(points, lambda row: row[0])
    }
    query_points = sorted(
        {
            (key, time + step * HOUR)
            for key, time, _ in points
            for step in (-0.1, 0, 3, 3.1)
        }
    )
    expected = [
        (
            key,
            time,
            max((t for t in times[key] if time - 3 * HOUR <= t <= time), default=None),
        )
        for key, time in query_points
    ]
    left_df = make_df(
        spark, "key int, datetime timestamp", [(None, hour(0)), *query_points]
    )
    reports_df = make_df(spark, "key int, reported timestamp", points * 2)
    joined_df = series.join_as_of(left_df, reports_df, "key", "reported", 3)
    assert collect_tuples(joined_df) == [(None, hour(0), None), *expected]
