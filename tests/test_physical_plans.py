"""Physical plan properties that the queries need in order to scale to large datasets."""

import re

import pytest

from hourloom import catalogue
from hourloom.sources.tables import load
from tests.support import get_physical_plan

QUERIES = catalogue.discover_queries()


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_latest_readings_for_one_station_push_down_filter_without_shuffle(plan):
    physical_plan = plan("latest_readings_sql")
    assert re.search(r"PushedFilters: .*EqualTo\(location_id,\d+\)", physical_plan)
    assert (
        "TakeOrderedAndProject" in physical_plan and count_shuffles(physical_plan) == 0
    )


def test_latest_readings_for_all_stations_apply_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("latest_readings_local"))


def test_radius_search_pushes_down_latitude_range(plan):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(latitude",
        plan("weather_stations_in_radius"),
    )


def test_value_predicates_are_pushed_down(plan, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(value,0.0\)", plan("station_coverage")
    )
    assert re.search(
        r"PushedFilters: .*IsNotNull\(pm2_5_cams\)", plan("latest_readings_local")
    )


def test_scans_prune_unused_columns(plan):
    assert "struct<location_id:bigint,parameter:string,value:double>" in plan(
        "invalid_value_report"
    )
    assert "struct<location_id:bigint,datetime:string>" in plan("merge_row_audit")
    assert "struct<location_id:bigint,datetime:string>" in plan("feed_quality_report")
    assert "datetime:timestamp,pm2_5_cams:float,ozone_cams:float>" in plan(
        "rolling_air_means"
    )


def test_merge_modes_share_one_join_and_audit_uses_no_join(plan):
    assert (
        len(re.findall(r"^\(\d+\) \w+Join", plan("feeds_merge_by_mode"), re.MULTILINE))
        == 1
    )
    assert "Join" not in plan("merge_row_audit")


@pytest.mark.parametrize(
    "name",
    [
        "archive_file_audit",
        "daily_pm25_grid",
        "hourly_gaps",
        "readings_with_weather",
        "station_coverage",
    ],
)
def test_joins_stay_equi_joins_when_broadcast_is_disabled(plan, configure, name):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.search("Broadcast|Cartesian|SinglePartition|EvalPython", plan(name))
