"""Small input tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed JSON and CSV text.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

from hourloom.cli import instant
from hourloom.schemas import AIR, AIR_WITH_DUST, HOURLY_MEASURES, WEATHER, Feed
from tests.support import HOUR, hour, make_payload, station, write_tables

NAN = float("nan")
ONE_WEEK = timedelta(days=7)
ONE_MICROSECOND = timedelta(microseconds=1)
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    'a,"b"\\',
    "two\nlines",
    "cr\r\nlf",
    "  Cầu e\u0301 ",
    "#1",
    "NaN",
]
STATION_IDS = [-5, 0, 1, 2, 3, 4, 5, 6, 7, 8, 2**62]
UNLISTED_STATION_ID = 99


def _generate_stations() -> list[dict]:
    coordinates = [
        (21.0, 105.8),
        (21.0, 105.8),
        (21.0015, 105.8),
        (21.003, 105.8),
        (21.2, 105.9),
        (10.0, 179.9995),
        (10.0, -179.9995),
        (90.0, 0.0),
        (89.9995, 120.0),
        (-89.9, -180.0),
        (21.4, 105.9),
    ]
    active_periods = {
        0: ("2023-01-30 05:30", "2025-01-02 00:00"),
        2: ("2024-12-01 12:00", "2025-01-01 12:00"),
        3: ("2025-01-01 10:00", "2025-01-01 02:00"),
        4: ("2025-01-01 03:00", "2025-01-01 03:00"),
        7: ("2019-05-05 00:00", "2021-12-31 23:59:59"),
        8: ("2026-01-01 00:00", "2024-01-01 00:00"),
    }
    rows = [
        station(
            location_id, *lat_lon, name=EDGE_CASE_STRINGS[i % len(EDGE_CASE_STRINGS)]
        )
        for i, (location_id, lat_lon) in enumerate(zip(STATION_IDS, coordinates))
    ]
    for row in rows:
        if period := active_periods.get(row["location_id"]):
            row["start_date"], row["end_date"] = map(instant, period)
    rows[0]["start_date"] += ONE_MICROSECOND
    return rows


def _random_timestamp_string(rng: random.Random) -> str | None:
    timestamp = hour(rng.randrange(-10, 10))
    valid_values = [
        f"{timestamp:%Y-%m-%d %H:%M:%S}",
        f"{timestamp:%Y-%m-%dT%H:%M:%S}Z",
        f"{timestamp + 7 * HOUR:%Y-%m-%d %H:%M:%S}+07:00",
        f"{timestamp - 3.5 * HOUR:%Y-%m-%dT%H:%M:%S}-03:30",
    ]
    invalid_values = [
        None,
        "",
        "NaT",
        "2025-01-01",
        "2025-02-30 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 00:00:00.5",
        " 2025-01-01 00:00:00",
        "2025-01-01 00:00:00\n",
        "2025-01-01 00:00:00+0700",
    ]
    return rng.choice(valid_values if rng.random() < 0.8 else invalid_values)


def _random_number(rng: random.Random) -> float | None:
    return rng.choice([None, NAN, 0.0, -1.5, *[round(rng.uniform(0, 120), 1)] * 8])


def _random_station_id(rng: random.Random) -> int:
    return rng.choice([*STATION_IDS, UNLISTED_STATION_ID, 1, 1, 1])


def _generate_pages(rng: random.Random, make_entry) -> list[str | None]:
    bodies = [
        json.dumps({"results": [make_entry() for _ in range(rng.randrange(8))]})
        for _ in range(20)
    ]
    malformed_bodies = [
        None,
        "",
        "<html>",
        "{}",
        "[]",
        '{"results": null}',
        bodies[0][:-1],
        bodies[1] + " x",
    ]
    return rng.sample(bodies + malformed_bodies, len(bodies + malformed_bodies))


def _inject_missing_fields(rng: random.Random, fields: dict) -> dict:
    retained_fields = {
        name: value for name, value in fields.items() if rng.random() > 0.06
    }
    return {
        name: value if rng.random() > 0.06 else None
        for name, value in retained_fields.items()
    }


def _generate_location_pages(rng: random.Random) -> list[tuple]:
    def make_entry() -> dict:
        coordinates = {
            "latitude": rng.choice([20.9, 21, 21.21]),
            "longitude": rng.choice([105.7, 106]),
        }
        fields = {
            "id": rng.randrange(3, 25),
            "name": rng.choice(EDGE_CASE_STRINGS),
            "country": {"name": rng.choice(EDGE_CASE_STRINGS)},
            "coordinates": rng.choice(
                ["", *[_inject_missing_fields(rng, coordinates)] * 9]
            ),
            "datetimeFirst": {"utc": _random_timestamp_string(rng)},
            "datetimeLast": {"utc": _random_timestamp_string(rng)},
        }
        return _inject_missing_fields(rng, fields) if rng.random() > 0.03 else 17

    return [
        (i, hour(i), body) for i, body in enumerate(_generate_pages(rng, make_entry))
    ]


def _generate_measurement_pages(rng: random.Random) -> list[tuple]:
    def make_entry() -> dict:
        fields = {
            "sensorsId": rng.choice([11, 12, "none"]),
            "parameter": {
                "name": rng.choice(["pm25", *EDGE_CASE_STRINGS]),
                "units": rng.choice(EDGE_CASE_STRINGS),
            },
            "datetime": {"utc": _random_timestamp_string(rng)},
            "value": rng.choice([-999, 0, 12.5, "n/a"]),
        }
        return _inject_missing_fields(rng, fields)

    return [
        (
            i,
            i % 3,
            hour(0),
            hour(9),
            rng.randint(1, 4),
            rng.choice([200] * 5 + [429]),
            body,
        )
        for i, body in enumerate(_generate_pages(rng, make_entry))
    ]


def _generate_measurements(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(1500):
        timestamp = (
            hour(rng.randrange(-1200, 1200) / 4)
            + rng.choice([0, 0, 0, 1]) * ONE_MICROSECOND
        )
        delay = rng.choice(
            [
                timedelta(0),
                HOUR,
                HOUR,
                72 * HOUR,
                ONE_WEEK,
                ONE_WEEK + ONE_MICROSECOND,
                -ONE_MICROSECOND,
            ]
        )
        row = (
            _random_station_id(rng),
            rng.choice([None, 11, 11, 12]),
            rng.choice(EDGE_CASE_STRINGS),
            timestamp if rng.random() > 0.03 else None,
            _random_number(rng),
            _random_number(rng),
            rng.choice([None, "", "PM25", "pm25 ", "co", "pm10", "pm1", *["pm25"] * 5]),
            rng.choice([None, "", "ppm", *["µg/m³"] * 5]),
            rng.choice([-999.0, 5000.0, *[_random_number(rng)] * 20]),
            (timestamp + 7 * HOUR).date(),
            timestamp + delay,
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    for step in range(-60, 60):
        timestamp = hour(step * 2)
        value = float(step // 4 % 3)
        ingestion_fields = timestamp.date(), timestamp + rng.choice([0, 30]) * HOUR
        rows.append(
            (
                1,
                13,
                "Mill",
                timestamp,
                21.0,
                105.8,
                "pm25",
                "µg/m³",
                value,
                *ingestion_fields,
            )
        )
    rows.append(
        (
            7,
            11,
            "Old",
            instant("1969-12-31 23:30"),
            0.0,
            0.0,
            "co",
            "ppm",
            1.0,
            date(2019, 5, 9),
            hour(0),
        )
    )
    return rows


def _generate_payloads(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(150):
        feed = rng.choice(["air"] * 6 + ["weather"] * 6 + ["Air"])
        start = rng.choice(
            [hour(-3), hour(-2.5), hour(-140), hour(120), instant("2022-08-01 12:00")]
        )
        interval_s = rng.choice([3600] * 12 + [10800, 1800, 0, -3600, None])
        hourly_values = {
            name: [
                _random_number(rng) for _ in range(rng.choice([24] * 60 + [30, 5, 0]))
            ]
            for name in (WEATHER if feed == "weather" else AIR_WITH_DUST).variables
            if rng.random() > 0.01
        }
        rows.append(
            make_payload(
                rng.randrange(10**6) * 1000 + i,
                _random_station_id(rng),
                feed,
                start,
                [],
                run_at=rng.choice([hour(5), hour(5) + ONE_MICROSECOND, hour(126)]),
                time_end=int(start.timestamp()) + rng.choice([43200] * 9 + [40000, 0]),
                interval_s=interval_s,
                hourly=hourly_values if rng.random() > 0.03 else None,
            )
        )
    return rows


def _generate_feed_files(rng: random.Random) -> list[tuple]:
    def generate_csv(feed: Feed) -> str:
        time_cols = rng.choice(
            [["datetime"], ["Time"], ["time", "DATETIME", "datetime"], ["stamp"]]
        )
        other_cols = [
            *feed.measures,
            feed.measures[0].upper(),
            "ID",
            "lat",
            "LAT",
            "long",
            " lon",
        ]
        header = time_cols + rng.sample(other_cols, len(other_cols) - 3)
        rng.shuffle(header)
        lines = [",".join(header)]
        for _ in range(rng.randrange(12)):
            fields = [
                (
                    (_random_timestamp_string(rng) or "")
                    if name in time_cols
                    else rng.choice(["", "NaN", "n/a", "1e2", "-3.5"])
                )
                for name in header
            ]
            lines.append(
                ",".join(
                    [*fields, "7"][: rng.choice([0, 3, 99, len(header), len(header)])]
                )
            )
        return rng.choice(["", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(
            lines + rng.choice([[], [""]])
        )

    air_files = [
        f"air_quality_cams_{suffix}.csv"
        for suffix in (0, 1, 2, "003", UNLISTED_STATION_ID, "1 (1)", 2**62, "")
    ]
    air_files += [
        "air_quality_cams_4.CSV",
        "air_quality_cams_4.csv.tmp",
        "old/x_4.csv",
        "a+b%20[1]é.csv",
    ]
    air_files += [
        "_partial_5.csv",
        ".hidden_6.csv",
        "12:30_7.csv",
        "location_id=8/part-0.csv",
    ]
    weather_files = [
        "weather_1.csv",
        "weather_meteo_1.csv",
        "weather_meteo_2.csv",
        "weather_x_3.csv",
    ]
    files = {f"air/{name}": generate_csv(AIR_WITH_DUST) for name in air_files}
    files |= {f"weather/{name}": generate_csv(WEATHER) for name in weather_files}
    files |= {
        "air/air_quality_cams_5.csv": "",
        "air/air_quality_cams_6.csv": "\ufeff",
        "air/air_quality_cams_7.csv": "\ndatetime,pm10_cams\n2025-01-01 00:00:00,1\n",
        "Air/air_quality_cams_8.csv": generate_csv(AIR),
        "weather_8.csv": generate_csv(WEATHER),
    }
    return [
        (path, instant(f"2024-12-{rng.randint(15, 16)}"), text)
        for path, text in files.items()
    ]


def _generate_feed_rows(rng: random.Random, feed: Feed) -> list[tuple]:
    return [
        (
            row_id,
            _random_station_id(rng),
            _random_timestamp_string(rng),
            *[_random_number(rng) for _ in feed.measures],
            hour(rng.randrange(-10, 10))
            + rng.choice([10 * HOUR, ONE_WEEK, 2 * ONE_WEEK]),
        )
        for row_id in rng.sample(range(1000), 300)
    ]


def _generate_station_hours(rng: random.Random) -> list[tuple]:
    rows = []
    for location_id in [*STATION_IDS, UNLISTED_STATION_ID]:
        timestamp, pm25_level = hour(-100), 70
        while timestamp < hour(130):
            pm25_level = rng.choice([pm25_level] * 40 + [30, 70, 70, 400])
            values = dict.fromkeys(HOURLY_MEASURES)
            values |= {name: _random_number(rng) for name in values}
            values["rain"] = 0.1
            values["wind_direction_10m"] = rng.choice(
                [None, 0, 22.5, 337.5, 360, -45, 725, 180]
            )
            values["pm2_5_cams"] = rng.choice(
                [None, NAN, 55, *[pm25_level + rng.randrange(3)] * 40]
            )
            if location_id == STATION_IDS[0]:
                values["pm2_5_cams"] = NAN
            rows.append(
                (location_id, timestamp, *values.values(), _random_number(rng), None)
            )
            timestamp += rng.choice([1] * 150 + [0.5, 0.5, 2, 4, 5, 60]) * HOUR
    return rows


def _generate_weather_stations() -> list[tuple]:
    def make_address(*fields: str | None) -> dict:
        return dict(zip(("city_district", "suburb", "city", "country_code"), fields))

    return [
        ("010", None, None, 21.0, 105.8, NAN, None, None),
        (
            "9",
            "",
            "XA",
            21.05,
            105.8,
            None,
            True,
            make_address("", "Ward", "City", None),
        ),
        (
            "10",
            "a\nb",
            "XA",
            21.05,
            105.8,
            3.0,
            True,
            make_address(None, "Cầu e\u0301/Ж_(2)½", None, "XA"),
        ),
        ("A/1=%", "Pier", "XB", 10.0, -179.9, 0.0, True, None),
        (
            "_pole",
            "Pole",
            None,
            89.9,
            -60.0,
            0.0,
            True,
            make_address(None, None, None, None),
        ),
        (
            "long",
            "Far",
            None,
            -89.95,
            10.0,
            0.0,
            True,
            make_address("ầ" * 200, None, None, ""),
        ),
        ("no", "Roof", None, 21.2, 105.9, 0.0, False, None),
    ]


def _generate_weather_observations(rng: random.Random) -> list[tuple]:
    rows = []
    boundary_timestamps = [
        instant(day) + offset * ONE_MICROSECOND
        for day in ("2022-01-01", "2025-01-15")
        for offset in (-1, 0, 1)
    ]
    for station_id in [*[row[0] for row in _generate_weather_stations()], "007", ""]:
        timestamps = [
            hour(half_hours / 2) for half_hours in rng.sample(range(-400, 400), 150)
        ]
        for timestamp in timestamps + boundary_timestamps:
            observation = (
                station_id,
                timestamp,
                *[_random_number(rng) for _ in range(9)],
            )
            rows += [observation] * rng.choice([1, 1, 2])
    return rows


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write all input tables to `folder`."""
    rng = random.Random(seed)
    return write_tables(
        folder,
        stations=_generate_stations(),
        location_pages=_generate_location_pages(rng),
        measurement_pages=_generate_measurement_pages(rng),
        measurements=_generate_measurements(rng),
        history_payloads=_generate_payloads(rng),
        recent_payloads=_generate_payloads(rng),
        feed_files=_generate_feed_files(rng),
        air_hourly=_generate_feed_rows(rng, AIR),
        weather_hourly=_generate_feed_rows(rng, WEATHER),
        station_hours=_generate_station_hours(rng),
        weather_stations=_generate_weather_stations(),
        weather_observations=_generate_weather_observations(rng),
    )
