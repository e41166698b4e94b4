"""Distances and coordinates on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the great-circle (haversine) distance between two points given in degrees."""
    lat_term = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(sin(radians(lon2 - lon1) / 2), 2)
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def to_cartesian_km(lat: Column | str, lon: Column | str) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred Cartesian x, y and z columns.

    A grid over these axes has no discontinuity at the antimeridian or singularity at the poles.
    """
    xy_radius = EARTH_RADIUS_KM * cos(radians(lat))
    return {
        "x": xy_radius * cos(radians(lon)),
        "y": xy_radius * sin(radians(lon)),
        "z": EARTH_RADIUS_KM * sin(radians(lat)),
    }


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def arc_to_degrees(arc_km: float) -> float:
    """Convert a great-circle distance to its central angle in degrees."""
    return math.degrees(arc_km / EARTH_RADIUS_KM)
