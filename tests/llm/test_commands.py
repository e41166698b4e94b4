"""Tests for the corpus query CLI."""

import json

from hourloom import cli
from hourloom.llm.__main__ import COMMANDS
from tests.llm.corpus import documents
from tests.support import collect_tuples


def test_command_writes_query_result(spark, tmp_path, capsys):
    documents(spark, [(1, "Same text"), (2, "same text")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    options = ["--data-dir", str(tmp_path), "--output", f"{tmp_path}/out"]
    assert cli.main(["similar-documents", *options], COMMANDS) == 0
    assert json.loads(capsys.readouterr().out)["rows_written"] == 2
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out"), "class_id") == [
        (1,),
        (1,),
    ]
