"""Series are joined to their reference series as whole histories. All readings are synthetic."""

import re

import pytest

from hourloom import session
from hourloom.models.expectation import estimate_expected_levels
from tests.support import make_df, hour, get_physical_plan, station, collect_tuples


@pytest.mark.parametrize(("absent_hours", "n_hours"), [(True, 24), (False, 21)])
def test_aligns_hours_without_timestamp_join_key(
    spark, monkeypatch, absent_hours, n_hours
):
    plans, original_stored = [], session._stored

    def capture_plan(df, *args):
        plans.append(get_physical_plan(df))
        return original_stored(df, *args)

    monkeypatch.setattr(session, "_stored", capture_plan)
    target_rows = [(1, "pm25", hour(n), 2.0 * n + 1) for n in range(20)] + [
        (1, "pm25", hour(20), None)
    ]
    reference_rows = [(2, "pm25", hour(n), float(n)) for n in range(24)]
    schema = "location_id long, parameter string, datetime timestamp, observed double"
    estimates_df = estimate_expected_levels(
        make_df(spark, schema, target_rows + reference_rows),
        make_df(spark, "stations", [station(1), station(2, lat=21.01)]),
        make_df(spark, "station_hours", []),
        absent_hours,
    )
    assert collect_tuples(
        estimates_df.filter("location_id = 1"), "datetime", "expected"
    ) == [(hour(n), pytest.approx(2 * n + 1)) for n in range(n_hours)]
    assert plans and not any(re.search("Left keys .*datetime", plan) for plan in plans)
