"""Column handling, key operators, lookups, payload expansion and feed alignment."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, rank

from hourloom.errors import ColumnError
from hourloom.operators import columns, keys, lookup, quality, ranks
from hourloom.operators.feeds import MERGE_MODES, join_feeds, align_evenly
from hourloom.operators.readings import to_wide
from hourloom.schemas import BIGINT, FLOAT, HOUR_KEY, struct
from tests.support import make_df, hour, make_payload, get_physical_plan, collect_tuples

NAN = float("nan")


def test_standardize_column_names_prefers_first_alias_and_last_duplicate():
    names = ["Time", "ID", "Station_ID", "lat", "LAT", "long", "pm"]
    expected = ["datetime", "ID", "location_id", "lat_3", "lat", "lon", "pm"]
    assert columns.standardize_column_names(names) == expected


def test_conform_to_schema_is_case_insensitive_and_rejects_unknown_columns(spark):
    target_schema = struct(id=BIGINT, rain=FLOAT, snow=FLOAT)
    conformed_df = columns.conform_to_schema(
        make_df(spark, "RAIN double, Id int", [(0.5, 1)]), target_schema
    )
    assert conformed_df.dtypes == [
        ("id", "bigint"),
        ("rain", "float"),
        ("snow", "float"),
    ]
    assert collect_tuples(conformed_df) == [(1, 0.5, None)]
    with pytest.raises(ColumnError, match="hail"):
        columns.conform_to_schema(make_df(spark, "hail double", []), target_schema)


def test_first_and_last_per_key_keep_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "k int, n int, v double",
        [(1, 1, None), (1, 2, 5.0), (1, 3, None), (None, 4, 6.0)],
    )
    assert collect_tuples(keys.first_per_key(df, ["k"], "n")) == [
        (None, 4, 6.0),
        (1, 1, None),
    ]
    assert collect_tuples(keys.last_per_key(df, ["k"], "n", "count")) == [
        (None, 4, 6.0, 1),
        (1, 3, None, 3),
    ]


def test_deduplicate_within_batches_keeps_all_keys_without_shuffle(spark):
    df = make_df(
        spark, "k int, v double", [(1, None), (1, 5.0), (None, 6.0), (2, 7.0)] * 50
    )
    deduplicated_df = keys.deduplicate_within_batches(df.coalesce(1), ["k"])
    assert "Exchange" not in get_physical_plan(deduplicated_df)
    assert collect_tuples(deduplicated_df) == [(None, 6.0), (1, None), (2, 7.0)]


def test_split_separates_all_rows_with_null_or_duplicate_keys(spark):
    df = make_df(
        spark, "a int, b int, v int", [(1, 1, 1), (1, 1, 1), (1, 2, 2), (None, 2, 3)]
    )
    valid_df, invalid_df = keys.split_on_key_violations(
        df, keys.find_key_violations(df, ["a", "b"])
    )
    assert collect_tuples(valid_df) == [(1, 2, 2)]
    assert collect_tuples(invalid_df) == [(None, 2, 3), (1, 1, 1), (1, 1, 1)]


def test_binned_rank_matches_window_rank(spark):
    rng = random.Random(1)
    choices = [0.0, -0.0, -3.0, 1e300, float("inf"), 50.0, 50.0, 50.0 + 1e-12]
    values = [rng.choice([*choices, rng.uniform(49.9, 50.1)]) for _ in range(300)]
    df = make_df(
        spark, "id int, g int, v double", [(n, n % 2, v) for n, v in enumerate(values)]
    )
    expected_df = df.withColumn(
        "r", rank().over(Window.partitionBy("g").orderBy(desc("v")))
    )
    binned_df = ranks.rank_descending(df, ["g"], "v", "r")
    assert collect_tuples(binned_df, "id", "r") == collect_tuples(
        expected_df, "id", "r"
    )


def test_binned_median_of_large_groups_matches_builtin_median(spark):
    rng = random.Random(1)
    sizes = enumerate([1, 2, 3, 4, 4, 50, 51])
    values = [
        (g, rng.choice([None, -2.5, 7.0, 7.0, rng.random()]))
        for g, n in sizes
        for _ in range(n)
    ]
    df = make_df(spark, "g int, v float", values + [(9, 1.0), (9, 2.0)])
    binned_df = ranks.mean_and_median(df, ["g"], "v", max_rows_in_task=10)
    assert "percentile" not in get_physical_plan(binned_df)
    assert collect_tuples(binned_df) == list(
        map(pytest.approx, collect_tuples(ranks.mean_and_median(df, ["g"], "v")))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_is_salted_above_broadcast_threshold(spark, configure, how):
    df = make_df(
        spark,
        "location_id int, datetime int",
        [(n % 3 or n, n) for n in range(60)] + [(None, None)],
    )
    lookup_df = make_df(
        spark, "location_id int, name string", [(1, "x" * 500), (3, None)]
    )
    broadcast_df = lookup.join_lookup(df, lookup_df, how)
    configure("spark.sql.autoBroadcastJoinThreshold", "500b")
    salted_df = lookup.join_lookup(df, lookup_df, how)
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(
        salted_df
    ) and "_salt" in get_physical_plan(salted_df)
    assert (
        collect_tuples(broadcast_df)
        == collect_tuples(salted_df)
        == collect_tuples(df.join(lookup_df, "location_id", how))
    )


def test_join_feeds_keeps_air_column_on_name_collision_even_when_null(spark):
    schema = "location_id int, datetime int, source string"
    air_df = make_df(spark, schema, [(1, 1, None)])
    weather_df = make_df(spark, schema, [(1, 1, "w"), (1, 2, "w")])
    assert collect_tuples(join_feeds(air_df, weather_df)) == [
        (1, 1, None),
        (1, 2, None),
    ]


@pytest.mark.parametrize("mode", MERGE_MODES)
def test_salted_join_on_skewed_keys_matches_plain_join(spark, mode):
    def make_feed(measure, row_counts):
        rows = [
            (1, time, measure, n % 2)
            for time, count in row_counts.items()
            for n in range(count)
        ]
        return make_df(
            spark, f"location_id int, datetime int, source string, {measure} int", rows
        )

    air_df = make_feed("ozone", {1: 30, 2: 30, 3: 1, 5: 2, 6: 1})
    weather_df = make_feed("rain", {1: 20, 3: 30, 4: 30, 5: 2, 7: 1})
    salted_df = align_evenly(air_df, weather_df, mode, max_rows=10)
    assert "_air_share" in get_physical_plan(salted_df)
    assert collect_tuples(salted_df) == collect_tuples(
        join_feeds(air_df, weather_df, mode)
    )


@pytest.mark.parametrize("mode", MERGE_MODES)
def test_quality_metrics_match_counts_from_merged_feeds(spark, mode):
    rng = random.Random(2)

    def make_feed(measure):
        rows = [
            (rng.randrange(2), hour(rng.randrange(9)), rng.choice([None, 1.0]))
            for _ in range(20)
        ]
        return make_df(
            spark, f"location_id long, datetime timestamp, {measure} double", rows
        )

    air_df = make_feed("ozone_cams")
    weather_df = make_feed("rain")
    merged_by_station = join_feeds(air_df, weather_df, mode).groupBy("location_id")
    expected_df = merged_by_station.agg(
        F.count("*"), count_distinct("datetime"), F.count("ozone_cams"), F.count("rain")
    )
    quality_df = quality.compute_station_quality(air_df, weather_df, mode).filter(
        "dataset = 'merged'"
    )
    metric_columns = (
        "location_id",
        "n_rows",
        "n_keys",
        "n_filled.ozone_cams",
        "n_filled.rain",
    )
    assert collect_tuples(quality_df, *metric_columns) == collect_tuples(expected_df)


def test_to_wide_drops_rows_without_key_or_value(spark):
    rows = [
        (1, hour(0), "co", 1.0),
        (1, hour(0), "co", 2.0),
        (1, hour(0), "pm25", NAN),
        (1, hour(1), "co", None),
        (1, hour(2), "CO", 1.0),
        (1, None, "co", 1.0),
    ]
    readings_df = make_df(
        spark,
        "location_id long, datetime timestamp, parameter string, value double",
        rows,
    )
    assert collect_tuples(to_wide(readings_df), *HOUR_KEY, "co", "pm25") == [
        (1, hour(0), 1.5, None)
    ]
