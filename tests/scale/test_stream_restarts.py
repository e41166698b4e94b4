"""A restarted stream does not reprocess earlier keys. The readings are synthetic."""

import pytest

from hourloom.sources.replay import deliver_in_batches
from hourloom.streaming import runner
from tests.support import collect_tuples


@pytest.mark.parametrize(
    ("files", "keeps_running", "logged"),
    [("Local", False, "false"), ("Local", True, "true"), ("RawLocal", False, "true")],
)
def test_short_run_checkpoints_state_as_snapshot(
    spark, configure, files, keeps_running, logged
):
    configure("spark.hadoop.fs.file.impl", f"org.apache.hadoop.fs.{files}FileSystem")
    assert (
        runner._state_settings(spark, keeps_running)[
            runner._CHANGELOG_CHECKPOINTING_KEY
        ]
        == logged
    )


def test_each_batch_writes_one_file_per_input_partition(spark, tmp_path):
    df = spark.range(0, 600, 1, 4).selectExpr("id AS landed", "id % 5 AS location_id")
    batches = deliver_in_batches(df, "landed", str(tmp_path))
    assert [len(list(tmp_path.glob("part-*"))) for _ in batches] == [4, 8, 12]
    assert collect_tuples(spark.read.parquet(str(tmp_path))) == collect_tuples(df)
