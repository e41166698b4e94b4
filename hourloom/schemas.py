"""Feed definitions, column names and schemas for all input tables."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Feed:
    """An hourly model feed, defined by its payload variables and file name prefixes."""

    name: str
    variables: tuple[str, ...]
    suffix: str
    file_prefix: str
    older_file_prefixes: tuple[str, ...] = ()

    @property
    def measures(self) -> list[str]:
        """The output column name for each variable."""
        return [variable + self.suffix for variable in self.variables]


# Variables of the two feeds, as named by the upstream model services.
AIR_VARIABLES = (
    "pm10",
    "pm2_5",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "ozone",
)
SURFACE_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "rain",
    "wind_speed_10m",
    "wind_direction_10m",
    "pressure_msl",
)
WEATHER_VARIABLES = (*SURFACE_VARIABLES, "boundary_layer_height")

AIR = Feed("air", AIR_VARIABLES, "_cams", "air_quality_cams_")
WEATHER = Feed("weather", WEATHER_VARIABLES, "", "weather_meteo_", ("weather_",))
AIR_WITH_DUST = replace(AIR, variables=(*AIR_VARIABLES, "dust"))
SURFACE_WEATHER = replace(WEATHER, variables=SURFACE_VARIABLES)
FEEDS = (AIR, WEATHER)

# The parameters that sensors report, in the column order of the wide datasets.
POLLUTANTS = ("co", "no2", "o3", "pm1", "pm10", "pm25", "so2")
MASS_UNITS = "µg/m³"

HOUR_KEY = ["location_id", "datetime"]
HOURLY_MEASURES = WEATHER.measures + AIR.measures

BIGINT = LongType()
INT = IntegerType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampType()
DATE = DateType()
BOOLEAN = BooleanType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Schema of Spark's binaryFile source. A file is only opened if `content` is selected.
BINARY_FILES = struct(
    path=TEXT, modificationTime=TIME, length=BIGINT, content=BinaryType()
)

TIMELINE = struct(
    time_start=BIGINT,
    time_end=BIGINT,
    interval_s=INT,
    hourly=struct(
        **dict.fromkeys(AIR_WITH_DUST.variables + WEATHER_VARIABLES, ArrayType(FLOAT))
    ),
)
HISTORY_PAYLOADS = struct(
    struct(payload_id=BIGINT, location_id=BIGINT, feed=TEXT, fetched_at=TIME), TIMELINE
)
RECENT_PAYLOADS = struct(
    struct(payload_id=BIGINT, location_id=BIGINT, feed=TEXT, run_at=TIME), TIMELINE
)
STATIONS = struct(
    location_id=BIGINT,
    name=TEXT,
    start_date=TIME,
    end_date=TIME,
    lat=DOUBLE,
    lon=DOUBLE,
)
STATION_HOURS = struct(
    location_id=BIGINT,
    datetime=TIME,
    **dict.fromkeys(HOURLY_MEASURES, FLOAT),
    lat=DOUBLE,
    lon=DOUBLE,
)
READINGS = struct(
    location_id=BIGINT,
    sensors_id=BIGINT,
    location=TEXT,
    datetime=TIME,
    lat=DOUBLE,
    lon=DOUBLE,
    parameter=TEXT,
    units=TEXT,
    value=DOUBLE,
)


def _feed_rows(feed: Feed) -> StructType:
    measures = dict.fromkeys(feed.measures, DOUBLE)
    return struct(
        row_id=BIGINT, location_id=BIGINT, datetime=TEXT, **measures, landed_at=TIME
    )


TABLES = {
    "location_pages": struct(page_id=BIGINT, fetched_at=TIME, body=TEXT),
    "stations": STATIONS,
    "measurements": struct(READINGS, file_day=DATE, landed_at=TIME),
    "lowcost_readings": struct(
        location_id=BIGINT,
        sensors_id=BIGINT,
        datetime=TIME,
        parameter=TEXT,
        units=TEXT,
        value=DOUBLE,
    ),
    "measurement_pages": struct(
        page_id=BIGINT,
        location_id=BIGINT,
        window_start=TIME,
        window_end=TIME,
        page_no=INT,
        http_status=INT,
        body=TEXT,
    ),
    "history_payloads": HISTORY_PAYLOADS,
    "recent_payloads": RECENT_PAYLOADS,
    "feed_files": struct(file_path=TEXT, landed_at=TIME, content=TEXT),
    "air_hourly": _feed_rows(AIR),
    "weather_hourly": _feed_rows(WEATHER),
    "station_hours": STATION_HOURS,
    "weather_stations": struct(
        station_id=TEXT,
        name=TEXT,
        country=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        elevation=DOUBLE,
        has_hourly=BOOLEAN,
        address=struct(city_district=TEXT, suburb=TEXT, city=TEXT, country_code=TEXT),
    ),
    "weather_observations": struct(
        station_id=TEXT,
        time=TIME,
        **dict.fromkeys(
            ("temp", "dwpt", "rhum", "prcp", "snow", "wdir", "wspd", "wpgt", "pres"),
            DOUBLE,
        ),
    ),
}
