"""Stream alignment scans stored rows once and counts keys only. The feed rows are synthetic."""

from functools import partial
from itertools import product
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from hourloom.operators import feeds
from hourloom.schemas import HOUR_KEY
from hourloom.streaming import feed_merge
from tests.support import make_df, hour, get_physical_plan, collect_tuples
from tests.test_streaming import HOURS_PER_WEEK, StreamSourceFolder, make_feed_row

MIDNIGHT = "2025-01-01 00:00:00"
ONE = "2025-01-01 01:00:00"
ID_COLUMNS = "air_row_id", "weather_row_id"


@pytest.fixture
def table(spark, tmp_path):
    return feed_merge.aligned_table(spark, str(tmp_path / "aligned"))


@pytest.fixture
def align(spark, tmp_path, table):
    """Write air and weather rows to the stream sources, run the job, and read the output table."""
    sources = StreamSourceFolder(tmp_path, "air_hourly"), StreamSourceFolder(
        tmp_path, "weather_hourly"
    )

    def run(*batches: list[dict]):
        paths = [source.deliver(*rows) for source, rows in zip(sources, batches)]
        feed_merge.align_streams(spark, *paths, table.path)
        return table.read()

    return run


def test_batch_scans_stored_rows_once_and_counts_only_keys(align, monkeypatch):
    align([make_feed_row(1, MIDNIGHT)], [])
    join_spy = Mock(wraps=feed_merge.join_summary)
    stack_spy = Mock(wraps=feeds.stack)
    monkeypatch.setattr(feed_merge, "join_summary", join_spy)
    monkeypatch.setattr(feeds, "stack", stack_spy)
    assert collect_tuples(align([], [make_feed_row(2, MIDNIGHT)]), *ID_COLUMNS) == [
        (1, 2)
    ]
    plan = get_physical_plan(join_spy.call_args.args[0])
    assert plan.count("load_no=00000001") == 1 and "Exchange" not in plan
    (stack_call,) = stack_spy.call_args_list
    assert [df.columns for df in stack_call.args[0].values()] == [HOUR_KEY, HOUR_KEY]


def test_read_scans_first_load_once_and_returns_latest_rows_per_hour(spark, table):
    loads = [
        [
            (1, hour(0), 1),
            (1, hour(1), 2),
            (1, hour(2), 3),
            (1, hour(HOURS_PER_WEEK), 4),
        ],
        [
            (1, hour(1), 5),
            (1, hour(1), 6),
            (1, hour(2), 7),
            (1, hour(-HOURS_PER_WEEK), 8),
        ],
        [(1, hour(2), 9), (1, hour(2), 9)],
    ]
    assert collect_tuples(table.read()) == []
    for batch_id, rows in enumerate(loads):
        table.upsert(make_df(spark, feed_merge.SCHEMA, rows), f"batch-{batch_id}")
    assert collect_tuples(table.read(), "air_row_id") == [
        (n,) for n in (1, 4, 5, 6, 8, 9, 9)
    ]
    plan = get_physical_plan(table.read())
    assert plan.count("load_no=00000001") == 1 and "Broadcast" not in plan


def test_edge_case_rows_are_joined_once_across_revisions_and_compaction(
    align, monkeypatch
):
    monkeypatch.setattr("hourloom.sinks.keyed_table.LOADS_PER_FOLD", 3)
    first = make_feed_row(1, MIDNIGHT, ozone_cams=1.0)
    same_id = make_feed_row(1, MIDNIGHT, ozone_cams=2.0)
    invalid_rows = [
        make_feed_row(None, MIDNIGHT),
        make_feed_row(8, None),
        make_feed_row(9, ""),
    ]
    assert collect_tuples(align([], [])) == []
    align(
        [first, first, make_feed_row(2, ONE, ozone_cams=float("nan")), *invalid_rows],
        [],
    )
    align([first], [make_feed_row(3, MIDNIGHT), *invalid_rows])
    align([same_id], [make_feed_row(3, MIDNIGHT)])
    assert collect_tuples(
        align([], [make_feed_row(4, MIDNIGHT)] * 2), *ID_COLUMNS, "ozone_cams"
    ) == [
        *product([1], [3, 4], [1.0, 2.0]),
        (2, None, None),
    ]


def test_stored_rows_count_toward_skew_threshold(align, monkeypatch):
    split_spy = Mock(wraps=feeds._split_off_crowded)
    monkeypatch.setattr(feeds, "_split_off_crowded", split_spy)
    monkeypatch.setattr(
        feed_merge, "align_evenly", partial(feeds.align_evenly, max_rows=50)
    )
    rows = [make_feed_row(row_id, MIDNIGHT) for row_id in range(8)]
    align(rows[:7], rows[:7])
    assert not split_spy.called
    assert collect_tuples(align(rows[7:], []), *ID_COLUMNS) == list(
        product(range(8), range(7))
    )
    assert split_spy.called


def test_hour_skewed_only_by_duplicates_yields_one_pair(align, monkeypatch):
    monkeypatch.setattr(
        feed_merge, "align_evenly", partial(feeds.align_evenly, max_rows=50)
    )
    duplicates = [make_feed_row(1, MIDNIGHT)] * 8
    assert collect_tuples(align(duplicates, duplicates), *ID_COLUMNS) == [(1, 1)]


def test_null_location_id_fails_batch(align, table):
    with pytest.raises(StreamingQueryException, match="are null"):
        align(
            [make_feed_row(1, MIDNIGHT) | {"location_id": None}],
            [make_feed_row(2, MIDNIGHT)],
        )
    assert not table.is_loaded()
