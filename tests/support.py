"""Test helpers for building small inputs and comparing results against SQL statements."""

import io
import json
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourloom.cli import instant
from hourloom.schemas import AIR, TABLES, WEATHER

HOUR = timedelta(hours=1)
START = instant("2025-01-01 00:00")


def hour(offset: float) -> datetime:
    """Return the timestamp `offset` hours after 2025-01-01 00:00 UTC."""
    return START + offset * HOUR


def _make_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Build a DataFrame from tuples or dicts; omitted fields are null."""
    if isinstance(schema, str):
        schema = TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def write_table(path: Path, table_name: str, rows: Iterable[Mapping | tuple]) -> str:
    """Write rows as a Parquet file with the schema of an input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(TABLES[table_name], rows), path)
    return str(path)


def write_tables(folder: Path, **rows: Iterable[Mapping | tuple]) -> str:
    """Write all input tables to a folder; unspecified tables are empty."""
    for table_name in TABLES:
        write_table(
            folder / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(folder)


def write_text(path: Path, text: str) -> str:
    """Write a text file without newline translation, creating parent folders as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def station(
    location_id: int, lat: float = 21.0, lon: float = 105.8, **overrides
) -> dict:
    """Build a station record that is active for the whole test period by default."""
    lifetime = {"start_date": instant("2020-01-01"), "end_date": instant("2025-06-01")}
    return {
        "location_id": location_id,
        "name": "Mill",
        "lat": lat,
        "lon": lon,
        **lifetime,
        **overrides,
    }


def make_payload(
    payload_id: int,
    location_id: int,
    feed: str,
    start: datetime,
    values: list,
    **overrides,
) -> dict:
    """Build an hourly payload that uses `values` for every variable of the feed."""
    variables = (AIR if feed == "air" else WEATHER).variables
    return {
        "payload_id": payload_id,
        "location_id": location_id,
        "feed": feed,
        "fetched_at": START,
        "run_at": start + len(values) * HOUR,
        "time_start": int(start.timestamp()),
        "time_end": int(start.timestamp()) + 3600 * len(values),
        "interval_s": 3600,
        "hourly": dict.fromkeys(variables, values) | overrides.pop("lists", {}),
        **overrides,
    }


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC and nulls first."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    tuples = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def snapshot_files(folder: Path | str) -> dict[str, bytes]:
    """Map every file under a folder to its contents, for asserting that nothing has changed."""
    return {
        str(path): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def read_csv_lines(folder: Path | str) -> list[str]:
    """Read the CSV part files under a folder in path order, keeping only the first header."""
    parts = [
        path.read_text().splitlines()
        for path in sorted(Path(folder).rglob("part-*.csv"))
    ]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the input tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table_name in TABLES:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(statement).to_arrow_table()


def _sort_canonically(table: pa.Table) -> pa.Table:
    exact_columns = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_floating(field.type)
    }
    rounded_columns = {
        name: pc.cast(table[name], pa.float32(), safe=False)
        for name in table.column_names
        if name not in exact_columns
    }
    keys = pa.table(exact_columns | rounded_columns)
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal columns, types and rows, ignoring row order; floats match within `tolerance`."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_canonically(actual), _sort_canonically(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} has other nulls"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        elif name.endswith("_json"):
            assert list(map(json.loads, actual_col.to_pylist())) == list(
                map(json.loads, expected_col.to_pylist())
            )
        elif not actual_col.equals(expected_col):
            index = pc.index(pc.not_equal(actual_col, expected_col), True).as_py()
            raise AssertionError(
                f"{name} in row {index} is {actual_col[index]}, not {expected_col[index]}"
            )
