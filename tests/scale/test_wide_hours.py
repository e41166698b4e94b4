"""Wide hourly rows are updated in the table without streaming state. The readings are synthetic."""

from hourloom.streaming.readings import wide_hour_table, widen_hours
from tests.support import hour, collect_tuples
from tests.test_streaming import (
    HOURS_PER_WEEK,
    StreamSourceFolder,
    uncommit_last_batch,
    reading,
)


def test_late_readings_are_merged_exactly_once_without_streaming_state(spark, tmp_path):
    source = StreamSourceFolder(tmp_path, "measurements")
    table = str(tmp_path / "wide")
    ozone = {"parameter": "o3"}
    pm10 = {"parameter": "pm10"}
    initial_rows = (
        reading(0, 1, 1.0),
        reading(0, 1, 1.0),
        reading(0, 1, 5.0) | ozone,
        reading(1, 1, 2.0),
    )
    late_rows = (
        reading(0.5, HOURS_PER_WEEK, 7.0),
        reading(0, HOURS_PER_WEEK, 0.0) | pm10,
        reading(0, HOURS_PER_WEEK + 1, 99.0),
    )
    for rows in (initial_rows, late_rows):
        widen_hours(spark, source.deliver(*rows), table)
        uncommit_last_batch(table)
        assert set(
            widen_hours(spark, source.path, table).figures["hours_stored"].values()
        ) == {0}
    stored_df = wide_hour_table(spark, table).read()
    assert collect_tuples(
        stored_df, "hour_start", "pm25", "o3", "pm10", "co", "n_readings"
    ) == [
        (hour(0), 3.0, 5.0, 0.0, None, 5),
        (hour(1), 2.0, None, None, None, 1),
    ]
    assert not list(tmp_path.glob("wide/_checkpoints/*/state/*"))
