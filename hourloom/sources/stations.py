"""Read the station list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_csv

from hourloom import storage
from hourloom.operators.columns import require_columns
from hourloom.schemas import STATIONS
from hourloom.sources.csv import KEEP_EMPTY_STRINGS, read_by_header
from hourloom.sources.tables import is_parquet, read_table

LOCATION_COLUMNS = ("location_id", "lat", "lon")
LIFETIME_COLUMNS = ("location_id", "start_date", "end_date")


def read_stations(
    spark: SparkSession, path: str, required_cols: Sequence[str] = LOCATION_COLUMNS
) -> DataFrame:
    """Read the station list: as Parquet if `path` ends in '.parquet', else as CSV.

    Raises if the input is missing or the CSV lacks any of `required_cols`.
    """
    if is_parquet(path):
        return read_table(spark, path, "stations")
    storage.require_inputs(spark, stations=path)
    df = read_by_header(spark, path, STATIONS, multiLine=True, **KEEP_EMPTY_STRINGS)
    require_columns(df, required_cols, "stations")
    timestamp_cols = {
        name: from_csv(name, "instant TIMESTAMP", {"timeZone": "UTC"})["instant"]
        for name in ("start_date", "end_date")
        if name in df.columns
    }
    return df.withColumns(timestamp_cols)
