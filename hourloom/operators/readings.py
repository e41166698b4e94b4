"""Cleaning and reshaping long-format sensor readings (one row per sensor and timestamp)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, isnan, lit, when

from hourloom.functions.times import SECONDS_PER_HOUR, time_bucket_start
from hourloom.functions.values import is_valid_concentration
from hourloom.schemas import HOUR_KEY, MASS_UNITS, POLLUTANTS

# Molar masses of the measured gases in g/mol, and molar volume in L/mol at 25 degrees C and 1 atm.
MOLAR_MASSES = {"co": 28.01, "no2": 46.01, "o3": 48.00, "so2": 64.07}
MOLAR_VOLUME = 24.45


def filter_valid_readings(readings_df: DataFrame) -> DataFrame:
    """Keep readings with a non-null timestamp and a non-negative value."""
    return readings_df.filter(is_valid_concentration() & col("datetime").isNotNull())


def convert_to_mass_units(readings_df: DataFrame) -> DataFrame:
    """Convert gases from ppm to ug/m^3. Values with unsupported or missing units become null."""
    factor = when(col("units") == MASS_UNITS, 1.0)
    for gas, molar_mass in MOLAR_MASSES.items():
        is_gas_in_ppm = (col("units") == "ppm") & (col("parameter") == gas)
        factor = factor.when(is_gas_in_ppm, 1000 * molar_mass / MOLAR_VOLUME)
    return readings_df.withColumns(
        {"value": col("value") * factor, "units": lit(MASS_UNITS)}
    )


def pollutant_means(pollutants: Sequence[str] = POLLUTANTS) -> list[Column]:
    """Return an aggregate expression for the mean of each pollutant.

    Unlike `pivot`, these need a single shuffle and also work on streaming DataFrames.
    """
    return [
        expr(f"avg(value) FILTER (WHERE parameter = '{name}') AS {name}")
        for name in pollutants
    ]


def to_wide(
    readings_df: DataFrame, pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Pivot to one row per station and timestamp that has data, with the mean of each pollutant."""
    valid_df = readings_df.filter(
        "location_id IS NOT NULL AND datetime IS NOT NULL"
    ).filter(
        col("parameter").isin(*pollutants) & col("value").isNotNull() & ~isnan("value")
    )
    return valid_df.groupBy(*HOUR_KEY).agg(*pollutant_means(pollutants))


def aggregate_hourly_pm25(readings_df: DataFrame) -> DataFrame:
    """Return the mean valid PM2.5 across sensors as `observed`, per station and UTC hour."""
    return (
        filter_valid_readings(readings_df)
        .filter("parameter = 'pm25'")
        .groupBy(
            "location_id",
            time_bucket_start("datetime", SECONDS_PER_HOUR).alias("datetime"),
        )
        .agg(avg("value").alias("observed"))
    )
