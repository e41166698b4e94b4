"""Many small weather outputs are read with few tasks. The observations are synthetic."""

from hourloom.plans.weather.export import reference_weather_export
from tests.support import hour, collect_tuples, write_tables


def test_small_outputs_are_read_into_few_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "8m")
    observations = [
        {"station_id": f"{n:03d}", "time": hour(0), "temp": 1.0} for n in range(100)
    ]
    df = reference_weather_export(
        spark, write_tables(tmp_path, weather_observations=observations)
    )
    assert collect_tuples(df, "station_id") == [(f"{n:03d}",) for n in range(100)]
    assert df.rdd.getNumPartitions() <= 10
