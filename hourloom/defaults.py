"""Default parameter values, which can be overridden for every job and query."""

from datetime import date, datetime
from typing import NamedTuple

from hourloom.functions.times import UTC


class Box(NamedTuple):
    """A bounding box in degrees, with inclusive bounds. May cross the antimeridian west to east."""

    west: float
    south: float
    east: float
    north: float


# The city covered by the sensor network.
CITY_BOX = Box(west=105.7, south=20.9, east=106.0, north=21.2)
CITY_CENTRE = (21.0285, 105.8542)
CITY_RADIUS_KM = 100.0

# Maximum distance at which a weather station or neighbour is representative of a station.
NEARBY_RADIUS_KM = 30.0

# Local date range of model history to ingest, and the start of the air quality model's coverage.
HISTORY_FIRST_DAY = date(2022, 8, 2)
HISTORY_LAST_DAY = date(2025, 10, 19)
AIR_MODEL_START = datetime(2022, 1, 1, tzinfo=UTC)

# Start timestamps for exporting weather station reports and crawling sensor readings.
WEATHER_REPORTS_START = datetime(2022, 1, 1, tzinfo=UTC)
CRAWL_START = datetime(2023, 1, 1, tzinfo=UTC)

# Lookback windows for a scheduled run: days to fetch, and days to overwrite in the CSV dataset.
FETCH_LOOKBACK_DAYS = 7
OVERWRITE_LOOKBACK_DAYS = 5

# Allowed lateness in the streaming jobs, relative to a row's event time.
HORIZON_DAYS = 7

# Reference time for queries on a directory of input tables. Jobs get theirs from the caller.
AS_OF = datetime(2025, 1, 15, tzinfo=UTC)

# PM2.5 concentration, in micrograms per cubic metre, above which air is considered polluted.
POLLUTION_THRESHOLD = 55.0
