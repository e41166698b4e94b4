"""Spatial analytics: colocated stations, regional smog events and gridded PM2.5."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    cos,
    count,
    count_distinct,
    degrees,
    explode,
    expr,
    floor,
    least,
    radians,
    struct,
    when,
)

from hourloom import defaults
from hourloom.analytics.daily import compute_daily_pm25
from hourloom.functions.geo import EARTH_RADIUS_KM, arc_to_degrees, distance_km
from hourloom.functions.values import integers
from hourloom.operators.components import with_connected_components
from hourloom.operators.lookup import join_lookup
from hourloom.operators.spatial import build_proximity_edges
from hourloom.session import materialize
from hourloom.sources.stations import LOCATION_COLUMNS
from hourloom.sources.tables import load

SAME_SITE_KM = 0.2

NODES_PER_DEGREE = 10
GRID_RADIUS_KM = 15.0
# Clamp distances to this minimum so a station exactly on a grid node gets a finite weight.
_MIN_DISTANCE_KM = 0.1


def group_colocated_stations(
    stations: DataFrame, radius_km: float = SAME_SITE_KM
) -> DataFrame:
    """Group stations into connected components, linking any two within `radius_km`.

    Each component's `site_id` is its lowest station ID.
    """
    edges = build_proximity_edges(
        stations.selectExpr("location_id AS id", "lat", "lon"), radius_km
    )
    nodes = stations.selectExpr("location_id AS node", "start_date", "end_date")
    site_members = with_connected_components(nodes, edges).withColumnsRenamed(
        {"node": "location_id", "component": "site_id"}
    )
    site_stats = site_members.groupBy("site_id").agg(
        count("*").alias("n_stations"),
        F.min("start_date").alias("site_start"),
        F.max("end_date").alias("site_end"),
    )
    enriched = join_lookup(
        site_members, materialize(site_stats), "inner", ["site_id"], ["location_id"]
    )
    return enriched.select("location_id", *site_stats.columns)


def detect_smog_events(
    station_days: DataFrame, stations: DataFrame, threshold: float, radius_km: float
) -> DataFrame:
    """Group station-days above `threshold` into events using connected components.

    Edges link stations within `radius_km` on the same day, and consecutive days at the same station.
    """
    with_coords = join_lookup(
        station_days.filter(station_days.level > threshold),
        stations.select(*LOCATION_COLUMNS),
        spread_by=["local_day"],
    )
    polluted_days = materialize(with_coords).withColumn(
        "node", struct("local_day", "location_id")
    )
    spatial_edges = build_proximity_edges(
        polluted_days.selectExpr("node AS id", "local_day AS layer", "lat", "lon"),
        radius_km,
    )
    temporal_edges = polluted_days.selectExpr(
        "node AS a", "struct(local_day + 1 AS local_day, location_id) AS b"
    )
    temporal_edges = temporal_edges.join(
        polluted_days.selectExpr("node AS b"), "b", "left_semi"
    )
    # The component ID is its minimum node: the first day and the lowest station ID on that day.
    return (
        with_connected_components(
            polluted_days, spatial_edges.unionByName(temporal_edges)
        )
        .groupBy(
            col("component.local_day").alias("first_day"),
            col("component.location_id").alias("first_location_id"),
        )
        .agg(
            F.max("local_day").alias("last_day"),
            count_distinct("location_id").alias("n_stations"),
            count("*").alias("n_station_days"),
            F.max("level").alias("peak_level"),
        )
    )


def compute_idw_weights(
    stations: DataFrame, radius_km: float = GRID_RADIUS_KM
) -> DataFrame:
    """Compute inverse squared distance weights for grid nodes within `radius_km` of each station.

    Candidate nodes come from each station's bounding box, so the full grid is never built.
    """
    nodes_per_180_deg = 180 * NODES_PER_DEGREE
    lat = col("lat")
    lon = col("lon")
    lat_delta = arc_to_degrees(radius_km)
    # Near a pole, the search radius covers all longitudes.
    sin_lon_delta = math.sin(radius_km / EARTH_RADIUS_KM) / cos(radians(lat))
    lon_delta = when(F.abs(sin_lon_delta) < 1, degrees(asin(sin_lon_delta))).otherwise(
        180
    )
    min_lon_index = floor((lon - lon_delta) * NODES_PER_DEGREE)
    max_lon_index = least(
        ceil((lon + lon_delta) * NODES_PER_DEGREE),
        min_lon_index + 2 * nodes_per_180_deg - 1,
    )
    lat_indices = integers(
        floor((lat - lat_delta) * NODES_PER_DEGREE),
        ceil((lat + lat_delta) * NODES_PER_DEGREE),
    )
    node_coords = [col(name) / NODES_PER_DEGREE for name in ("lat_index", "lon_index")]
    return (
        stations.withColumn("lat_index", explode(lat_indices))
        .filter(F.abs("lat_index") <= nodes_per_180_deg / 2)
        .withColumn("lon_index", explode(integers(min_lon_index, max_lon_index)))
        .withColumn(
            "lon_index",
            expr(
                f"pmod(lon_index + {nodes_per_180_deg}, {2 * nodes_per_180_deg}) - {nodes_per_180_deg}"
            ),
        )
        .withColumn("km", distance_km(lat, lon, *node_coords))
        .filter(col("km") <= radius_km)
        .selectExpr(
            "location_id",
            "int(lat_index)",
            "int(lon_index)",
            f"1 / pow(greatest(km, {_MIN_DISTANCE_KM}D), 2) AS weight",
        )
    )


def interpolate_to_grid(station_days: DataFrame, stations: DataFrame) -> DataFrame:
    """Interpolate daily station PM2.5 onto grid nodes using inverse distance weighting."""
    return (
        join_lookup(
            station_days,
            materialize(compute_idw_weights(stations)),
            spread_by=["local_day"],
        )
        .groupBy("local_day", "lat_index", "lon_index")
        .agg(
            expr("count(*) AS n_stations"),
            expr("sum(weight * level) / sum(weight) AS pm2_5"),
        )
    )


def colocated_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group colocated stations by site so their histories can be combined."""
    return group_colocated_stations(load(spark, data_dir, "stations"))


def regional_smog_events(
    spark: SparkSession,
    data_dir: str,
    above: float = defaults.POLLUTION_THRESHOLD,
    radius_km: float = defaults.NEARBY_RADIUS_KM,
) -> DataFrame:
    """Detect smog events across neighbouring stations and consecutive days."""
    station_days = compute_daily_pm25(load(spark, data_dir, "station_hours"))
    return detect_smog_events(
        station_days, load(spark, data_dir, "stations"), above, radius_km
    )


def daily_pm25_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily PM2.5 onto a 0.1-degree grid using stations within 15 km of each node."""
    station_days = compute_daily_pm25(load(spark, data_dir, "station_hours"))
    return interpolate_to_grid(station_days, load(spark, data_dir, "stations"))
