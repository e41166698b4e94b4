"""Cross-source validation: compare models with observations and stations with their neighbours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom import defaults
from hourloom.functions.times import SECONDS_PER_HOUR, time_bucket_start
from hourloom.operators.keys import last_per_key
from hourloom.operators.lookup import join_lookup
from hourloom.operators.payloads import accepted_of_feed, expand
from hourloom.operators.readings import (
    aggregate_hourly_pm25,
    to_wide,
    filter_valid_readings,
)
from hourloom.operators.series import join_as_of
from hourloom.operators.spatial import find_nearest_neighbours
from hourloom.plans.weather.stations import assign_nearest_weather_stations
from hourloom.schemas import FEEDS, HOUR_KEY, MASS_UNITS, Feed
from hourloom.session import materialize
from hourloom.sources.tables import load, load_valid_measurements

# Map each sensor parameter to its model column, and each modelled weather column to its
# observation column.
PARAMETER_TO_MODEL_COLUMN = {
    "pm25": "pm2_5_cams",
    "pm10": "pm10_cams",
    "co": "carbon_monoxide_cams",
    "no2": "nitrogen_dioxide_cams",
    "so2": "sulphur_dioxide_cams",
    "o3": "ozone_cams",
}
MODEL_TO_OBSERVED_COLUMN = {
    "temperature_2m": "temp",
    "relative_humidity_2m": "rhum",
    "precipitation": "prcp",
    "pressure_msl": "pres",
    "wind_speed_10m": "wspd",
    "wind_direction_10m": "wdir",
}
NUM_NEIGHBOURS = 3
MAX_REPORT_AGE_HOURS = 3


def compute_air_model_errors(
    readings: DataFrame, station_hours: DataFrame
) -> DataFrame:
    """Compare the sensors' hourly means with the modelled values, per station and pollutant."""
    mass_readings = filter_valid_readings(readings).filter(readings.units == MASS_UNITS)
    by_hour = mass_readings.withColumn(
        "datetime", time_bucket_start("datetime", SECONDS_PER_HOUR)
    )
    stack_args = ", ".join(
        f"'{name}', {name}, double({column})"
        for name, column in PARAMETER_TO_MODEL_COLUMN.items()
    )
    stack_expr = f"stack({len(PARAMETER_TO_MODEL_COLUMN)}, {stack_args}) AS (parameter, observed, modelled)"
    # In wide format, the hourly means are already partitioned by the join key.
    return (
        to_wide(by_hour, list(PARAMETER_TO_MODEL_COLUMN))
        .join(station_hours, HOUR_KEY)
        .selectExpr("location_id", stack_expr)
        .dropna()
        .groupBy("location_id", "parameter")
        .agg(
            F.expr("count(*) AS n_hours"),
            F.expr("avg(observed) AS mean_observed"),
            F.expr("avg(modelled) AS mean_modelled"),
            F.expr("avg(abs(observed - modelled)) AS mae"),
            F.expr("sqrt(avg(pow(observed - modelled, 2))) AS rmse"),
        )
    )


def compute_weather_model_errors(
    station_hours: DataFrame, observations: DataFrame, station_mapping: DataFrame
) -> DataFrame:
    """Compare modelled weather with the assigned weather station's reports at the same timestamp.

    Wind direction errors are wrapped to [-180, 180) degrees.
    """
    error_exprs = {
        name: f"double({name}) - {observed_column}"
        for name, observed_column in MODEL_TO_OBSERVED_COLUMN.items()
    }
    error_exprs["wind_direction_10m"] = (
        f"pmod({error_exprs['wind_direction_10m']} + 180, 360) - 180"
    )
    reports = observations.selectExpr(
        "station_id AS weather_station_id",
        "time AS datetime",
        *MODEL_TO_OBSERVED_COLUMN.values(),
    ).distinct()
    id_columns = ["location_id", "weather_station_id"]
    return (
        join_lookup(station_hours, station_mapping)
        .join(reports, ["weather_station_id", "datetime"])
        .selectExpr(
            *id_columns, *[f"{expr} AS {name}" for name, expr in error_exprs.items()]
        )
        .unpivot(id_columns, list(error_exprs), "variable", "error")
        .filter("error IS NOT NULL")
        .groupBy("location_id", "variable", "weather_station_id")
        .agg(
            F.expr("count(*) AS n_hours"),
            F.expr("avg(error) AS bias"),
            F.expr("avg(abs(error)) AS mae"),
        )
    )


def join_weather_asof(
    readings: DataFrame, observations: DataFrame, station_mapping: DataFrame
) -> DataFrame:
    """As-of join each valid reading to its weather station's latest report within the age limit."""
    measure_exprs = [
        f"{name} AS {name}_ref" for name in ("temp", "rhum", "wspd", "wdir")
    ]
    reports = observations.selectExpr(
        "station_id AS weather_station_id", "time AS weather_time", *measure_exprs
    )
    valid_readings = filter_valid_readings(readings).select(
        "location_id", "sensors_id", "datetime", "parameter", "value"
    )
    readings_with_station = join_lookup(valid_readings, station_mapping, "left")
    return join_as_of(
        readings_with_station,
        reports,
        "weather_station_id",
        "weather_time",
        MAX_REPORT_AGE_HOURS,
    )


def find_nearest_stations(series: DataFrame, stations: DataFrame, k: int) -> DataFrame:
    """Find each station's `k` nearest neighbours within 30 km, among stations in both inputs."""
    active_stations = stations.join(
        series.select("location_id").distinct(), "location_id", "left_semi"
    )
    locations = materialize(
        active_stations.selectExpr("location_id AS id", "lat", "lon")
    )
    neighbours = find_nearest_neighbours(locations, defaults.NEARBY_RADIUS_KM, k)
    rename_exprs = (
        "id AS location_id",
        "neighbour AS neighbour_id",
        "rank AS neighbour_rank",
    )
    return materialize(neighbours.selectExpr(*rename_exprs, "distance_km"))


def compute_neighbour_agreement(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare each station's hourly PM2.5 with its nearest neighbours over overlapping hours."""
    series = materialize(aggregate_hourly_pm25(readings))
    neighbours = find_nearest_stations(series, stations, NUM_NEIGHBOURS)
    pair_key = ["location_id", "neighbour_id"]
    neighbour_series = series.selectExpr(
        "location_id AS neighbour_id", "datetime", "observed AS theirs"
    )
    pair_stats = (
        join_lookup(series, neighbours.select(*pair_key))
        .join(neighbour_series, ["neighbour_id", "datetime"])
        .groupBy(*pair_key)
        .agg(
            F.expr("count(*) AS n_hours"),
            F.expr("avg(observed) AS mean_own"),
            F.expr("avg(theirs) AS mean_neighbour"),
            F.expr("avg(abs(observed - theirs)) AS mae"),
        )
    )
    return neighbours.join(pair_stats, pair_key, "left").fillna({"n_hours": 0})


def _compute_revision_deltas(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Compute the `change` from first to last value per station, variable and past hour."""

    def build_delta_expr(variable: str, column: str) -> str:
        order_expr = f"IF({column} IS NULL, NULL, run_at)"
        delta_expr = (
            f"double(max_by({column}, {order_expr})) - min_by({column}, {order_expr})"
        )
        return f"IF(count({column}) > 1, {delta_expr}, NULL) AS {variable}"

    run_key = ["run_at", "location_id"]
    return (
        expand(
            last_per_key(accepted_of_feed(payloads, feed), run_key, "payload_id"),
            feed,
            run_key,
        )
        .filter("datetime <= run_at")
        .groupBy(*HOUR_KEY)
        .agg(*map(F.expr, map(build_delta_expr, feed.variables, feed.measures)))
        .unpivot("location_id", list(feed.variables), "variable", "change")
    )


def summarize_revisions(payloads: DataFrame) -> DataFrame:
    """Summarize revisions to past hours between first and last run, per station and variable."""
    air_deltas, weather_deltas = (
        _compute_revision_deltas(payloads, feed) for feed in FEEDS
    )
    return (
        air_deltas.union(weather_deltas)
        .filter("change IS NOT NULL")
        .groupBy("location_id", "variable")
        .agg(
            F.expr("count(*) AS n_hours"),
            F.expr("count_if(change <> 0) AS n_revised"),
            F.expr("avg(abs(change)) AS mean_abs_change"),
            F.expr("max(abs(change)) AS max_abs_change"),
        )
    )


def _load_reference_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    stations, weather_stations = (
        load(spark, data_dir, name) for name in ("stations", "weather_stations")
    )
    station_mapping = materialize(
        assign_nearest_weather_stations(stations, weather_stations).drop("distance_km")
    )
    return load(spark, data_dir, "weather_observations"), station_mapping


def observed_vs_modelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute air quality model errors against sensor readings, per station and pollutant."""
    return compute_air_model_errors(
        load_valid_measurements(spark, data_dir), load(spark, data_dir, "station_hours")
    )


def weather_model_vs_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather model errors at each station against its nearest weather station."""
    station_hours = load(spark, data_dir, "station_hours")
    return compute_weather_model_errors(
        station_hours, *_load_reference_weather(spark, data_dir)
    )


def readings_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid reading to its weather station's latest report, up to three hours old."""
    return join_weather_asof(
        load_valid_measurements(spark, data_dir),
        *_load_reference_weather(spark, data_dir),
    )


def neighbour_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's measured PM2.5 with its three nearest neighbours to find outliers."""
    readings = load_valid_measurements(spark, data_dir)
    return compute_neighbour_agreement(readings, load(spark, data_dir, "stations"))


def revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much later runs revise past hours, which an insert-only table would miss."""
    return summarize_revisions(load(spark, data_dir, "recent_payloads"))
