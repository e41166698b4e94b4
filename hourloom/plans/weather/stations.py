"""Find the weather stations near a location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hourloom import defaults
from hourloom.functions.geo import arc_to_degrees, distance_km
from hourloom.operators.spatial import nearest
from hourloom.report import JobReport
from hourloom.session import create_scratch_folder
from hourloom.sinks.csv import write_csv
from hourloom.sources.stations import read_stations
from hourloom.sources.tables import load, read_table, table_path

_ROUNDING_MARGIN_DEGREES = 1e-6

# Weather station ids, as a list or as a DataFrame with a `station_id` column.
ApprovedStations = list[str] | DataFrame


def read_catalogue(
    spark: SparkSession, path: str, approved: ApprovedStations | None = None
) -> DataFrame:
    """Read the weather station catalogue. If given, `approved` overrides the `has_hourly` flag."""
    catalogue = read_table(spark, path, "weather_stations")
    if isinstance(approved, DataFrame):
        flags_df = approved.selectExpr("station_id", "true AS has_hourly").distinct()
        return catalogue.drop("has_hourly").join(flags_df, "station_id", "left")
    if approved is not None:
        return catalogue.withColumn(
            "has_hourly", catalogue.station_id.isin(list(approved))
        )
    return catalogue


def filter_within_radius(
    catalogue: DataFrame, centre: tuple[float, float], radius_km: float
) -> DataFrame:
    """Filter to weather stations within `radius_km` of `centre` and add `distance_km`."""
    lat, lon = centre
    # The latitude filter is redundant, but unlike the distance filter it can be pushed down.
    lat_delta = arc_to_degrees(radius_km) + _ROUNDING_MARGIN_DEGREES
    distance = distance_km(lit(lat), lit(lon), catalogue.latitude, catalogue.longitude)
    return (
        catalogue.filter(catalogue.latitude.between(lat - lat_delta, lat + lat_delta))
        .withColumn("distance_km", distance)
        .filter(col("distance_km") <= radius_km)
    )


def assign_nearest_weather_stations(
    stations: DataFrame,
    catalogue: DataFrame,
    radius_km: float = defaults.NEARBY_RADIUS_KM,
) -> DataFrame:
    """Give each station's nearest approved `weather_station_id`, if one is within `radius_km`."""
    locations_df = stations.selectExpr("location_id AS id", "lat", "lon")
    approved_df = catalogue.filter("has_hourly").selectExpr(
        "station_id AS id", "latitude AS lat", "longitude AS lon"
    )
    return nearest(locations_df, approved_df, radius_km).selectExpr(
        "id AS location_id", "neighbour AS weather_station_id", "distance_km"
    )


def map_weather_stations(
    spark: SparkSession,
    stations: str,
    catalogue: str,
    output: str,
    radius_km: float = defaults.NEARBY_RADIUS_KM,
    approved: ApprovedStations | None = None,
) -> JobReport:
    """Write a CSV mapping each air-quality station to its nearest approved weather station.

    If `approved` is omitted, the catalogue's `has_hourly` flag determines approval.
    """
    report = JobReport("map-weather-stations", output)
    stations_df = read_stations(spark, stations)
    assigned_df = assign_nearest_weather_stations(
        stations_df, read_catalogue(spark, catalogue, approved), radius_km
    )
    renamed_df = assigned_df.toDF(
        "aq_station_id", "assigned_weather_station_id", "distance_km"
    )
    mapping_df = report.attach("stations_assigned", renamed_df)
    write_csv(mapping_df.drop("distance_km"), output, ["aq_station_id"])
    return report


def weather_station_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's nearest approved weather station within 30 km, with the distance."""
    input_paths = table_path(data_dir, "stations"), table_path(
        data_dir, "weather_stations"
    )
    report = map_weather_stations(
        spark, *input_paths, create_scratch_folder(spark, "mapping")
    )
    return report.tables["stations_assigned"]


def weather_stations_in_radius(
    spark: SparkSession,
    data_dir: str,
    centre: tuple[float, float] = defaults.CITY_CENTRE,
    radius_km: float = defaults.CITY_RADIUS_KM,
) -> DataFrame:
    """Return all weather stations, approved or not, within `radius_km` of the city centre."""
    catalogue = load(spark, data_dir, "weather_stations").drop("has_hourly", "address")
    return filter_within_radius(catalogue, centre, radius_km)
