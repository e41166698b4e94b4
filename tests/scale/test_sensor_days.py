"""Drift detection shuffles one row per sensor and day. All readings are synthetic."""

from hourloom import session
from hourloom.models.drift import find_faulty_periods
from tests.support import make_df, hour, get_physical_plan, station, collect_tuples


def find_periods(spark, values: dict[int, float | None]) -> list[tuple]:
    sensor = {"location_id": 1, "sensors_id": 1, "parameter": "pm25", "units": "µg/m³"}
    rows = [
        sensor | {"datetime": hour(n), "value": value} for n, value in values.items()
    ]
    periods_df = find_faulty_periods(
        make_df(spark, "lowcost_readings", rows),
        make_df(spark, "stations", [station(1)]),
        make_df(spark, "station_hours", []),
    )
    return collect_tuples(periods_df, "period_start", "period_end", "finding")


def test_aggregates_days_in_one_shuffle_and_detects_faults_across_midnight(
    spark, monkeypatch
):
    steps, original_stored = [], session._stored

    def capture_step(df, *args):
        result_df = original_stored(df, *args)
        steps.append((get_physical_plan(df), result_df))
        return result_df

    monkeypatch.setattr(session, "_stored", capture_step)
    midnights = range(17 + 24, 17 + 40 * 24, 24)
    values = {n: 10.0 + n % 7 for n in range(17, 17 + 40 * 24)}
    for midnight in midnights:
        values |= dict.fromkeys(range(midnight - 1, midnight + 5), 5.0)
    values |= dict.fromkeys(range(50, 61), 7.0) | {55: 8.0}
    values |= dict.fromkeys(range(74, 81), None)
    del values[77]
    stuck_periods = [
        (hour(midnight - 1), hour(midnight + 5), "stuck") for midnight in midnights
    ]
    assert find_periods(spark, values) == sorted(
        [*stuck_periods, (hour(74), hour(81), "invalid")]
    )
    plan, sensor_days_df = steps[0]
    assert (sensor_days_df.count(), plan.count(") Exchange")) == (40, 1)
