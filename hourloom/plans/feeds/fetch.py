"""Fetch air and weather payloads for all stations from the model services."""

import math
from collections.abc import Mapping
from datetime import UTC, date, datetime, timedelta
from urllib.parse import urlencode

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    format_string,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from hourloom import defaults, storage
from hourloom.functions.times import SECONDS_PER_HOUR, LOCAL_TZ, UTC
from hourloom.operators.columns import stack
from hourloom.operators.payloads import accepted
from hourloom.report import JobReport
from hourloom.schemas import BIGINT, FEEDS, TIMELINE, struct
from hourloom.session import materialize
from hourloom.sources.service import ServiceClient
from hourloom.sources.stations import read_stations
from hourloom.sources.tables import read_table

_REQUEST_KEY = ["location_id", "feed"]
# Responses are written in batches of about this size, so an interruption loses at most one batch.
_REQUESTS_PER_BATCH = 20_000


def get_recent_date_range(run_at: datetime) -> tuple[date, date]:
    """Return the first and last local dates that a scheduled run requests."""
    today = run_at.astimezone(LOCAL_TZ).date()
    return today - timedelta(days=defaults.FETCH_LOOKBACK_DAYS), today


def build_payload_requests(
    stations: DataFrame, urls: Mapping[str, str], first_day: date, last_day: date
) -> DataFrame:
    """Build a request `url` per station and feed for hourly data in the given local date range."""
    requests = {}
    for feed in FEEDS:
        params = {
            "hourly": ",".join(feed.variables),
            "start_date": first_day,
            "end_date": last_day,
            "timezone": "Asia/Bangkok",
            "timeformat": "unixtime",
        }
        base_url = (
            urls[feed.name]
            + ("&" if "?" in urls[feed.name] else "?")
            + urlencode(params)
        )
        location_params = format_string("&latitude=%.6f&longitude=%.6f", "lat", "lon")
        requests[feed.name] = stations.select(
            "location_id", concat(lit(base_url), location_params).alias("url")
        )
    return stack(requests, "feed")


def parse_payloads(responses: DataFrame) -> DataFrame:
    """Add the time range, interval and hourly arrays parsed from `body`, or nulls if absent."""
    hourly_schema = struct(TIMELINE["hourly"].dataType, time=ArrayType(BIGINT))
    parsed = responses.withColumn(
        "hourly", from_json("body", struct(hourly=hourly_schema))["hourly"]
    )
    interval_expr = (
        f"coalesce(get(hourly.time, 1) - get(hourly.time, 0), {SECONDS_PER_HOUR})"
    )
    return parsed.withColumns(
        {
            "time_start": expr("get(hourly.time, 0)"),
            "time_end": expr(f"try_element_at(hourly.time, -1) + {interval_expr}"),
            "interval_s": expr(f"try_cast({interval_expr} AS INT)"),
            "hourly": parsed.hourly.dropFields("time"),
        }
    )


def fetch_and_land_responses(
    requests: DataFrame, client: ServiceClient, output: str, run_at: datetime
) -> JobReport:
    """Send the `requests` that do not yet have a valid payload for this run in `output`.

    Every response, including failures, is appended with its raw body and parsed payload. The
    output can be read as either recent payloads or history payloads.
    """
    spark = requests.sparkSession
    report = JobReport("fetch-payloads", output)
    storage.make_folder(spark, output)

    def read_landed_payloads() -> DataFrame:
        return read_table(spark, output, "recent_payloads")

    def find_pending_requests() -> DataFrame:
        valid_payloads = accepted(
            read_landed_payloads().filter(col("run_at") == run_at)
        )
        return requests.join(valid_payloads, _REQUEST_KEY, "left_anti")

    pending_keys = materialize(find_pending_requests().select(*_REQUEST_KEY))
    n_batches = math.ceil(pending_keys.count() / _REQUESTS_PER_BATCH)
    # Batch by station, so a job streaming from the output gets both of a station's feeds together.
    station_batch = pmod(xxhash64("location_id"), lit(n_batches))
    last_id = read_landed_payloads().agg(F.max("payload_id")).first()[0] or 0
    n_fetched = 0
    for batch_id in range(n_batches):
        batch_requests = requests.join(
            pending_keys.filter(station_batch == batch_id), _REQUEST_KEY
        )
        metadata = {
            "payload_id": monotonically_increasing_id() + last_id + 1,
            "run_at": lit(run_at),
            "fetched_at": lit(datetime.now(UTC)),
        }
        # Don't store the URL, since it may contain an API key.
        responses = parse_payloads(client.ask(batch_requests).drop("url")).withColumns(
            metadata
        )
        metrics = Observation()
        responses = responses.observe(
            metrics, count("*").alias("n"), F.max("payload_id").alias("id")
        )
        responses.write.mode("append").parquet(output)
        last_id = metrics.get["id"] or last_id
        n_fetched = n_fetched + metrics.get["n"]
    report.note(requests=n_fetched)
    report.flag("still_missing", find_pending_requests().select(*_REQUEST_KEY))
    return report


def fetch_payloads(
    spark: SparkSession,
    stations: str,
    output: str,
    air_url: str,
    weather_url: str,
    run_at: datetime | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    requests_per_second: float = ServiceClient.requests_per_second,
    connections: int = ServiceClient.connections,
) -> JobReport:
    """Fetch and land both feeds for all stations. Rerun with the same `run_at` to resume.

    If omitted, `run_at` defaults to the current time and is included in the report. The date range
    defaults to the run's local date and the previous seven days.
    """
    run_time = run_at or datetime.now(UTC).replace(microsecond=0)
    default_first_day, default_last_day = get_recent_date_range(run_time)
    date_range = first_day or default_first_day, last_day or default_last_day
    urls = {"air": air_url, "weather": weather_url}
    requests = build_payload_requests(read_stations(spark, stations), urls, *date_range)
    report = fetch_and_land_responses(
        requests, ServiceClient(requests_per_second, connections), output, run_time
    )
    if not run_at:
        report.note(run_at=run_time)
    return report
