-- The hourly means of the stations in the city's box, with the weather that was reported nearby.
WITH pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.results[*]') END AS results
    FROM location_pages
),
elements AS (
    SELECT page_id, fetched_at, unnest(results) AS element, generate_subscripts(results, 1) AS place
    FROM pages
),
entries AS (
    SELECT
        page_id, place, fetched_at,
        TRY_CAST(element ->> '$.id' AS BIGINT) AS location_id,
        TRY_CAST(element ->> '$.coordinates.latitude' AS DOUBLE) AS lat,
        TRY_CAST(element ->> '$.coordinates.longitude' AS DOUBLE) AS lon,
        element ->> '$.datetimeFirst.utc' AS since,
        element ->> '$.datetimeLast.utc' AS until,
        CASE WHEN regexp_full_match(
                since, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
            THEN TRY_CAST(since || if(length(since) = 19, 'Z', '') AS TIMESTAMPTZ)
        END AS first_time,
        CASE WHEN regexp_full_match(
                until, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
            THEN TRY_CAST(until || if(length(until) = 19, 'Z', '') AS TIMESTAMPTZ)
        END AS last_time
    FROM elements
),
latest AS (
    SELECT *
    FROM entries
    WHERE location_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND first_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY page_id DESC, place DESC) = 1
),
approved AS (
    SELECT *
    FROM weather_stations
    WHERE station_id IN (
        SELECT a.station_id
        FROM weather_observations a JOIN weather_observations b
            ON a.station_id = b.station_id AND epoch_us(b.time) = epoch_us(a.time) + 3600000000
    )
),
city AS (
    SELECT s.*, CASE WHEN w.distance_km <= 30 THEN w.station_id END AS weather_station_id
    FROM latest s
    LEFT JOIN LATERAL (
        SELECT
            station_id,
            2 * 6371 * asin(least(1, sqrt(
                pow(sin(radians(latitude - s.lat) / 2), 2)
                + cos(radians(s.lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - s.lon) / 2), 2)
            ))) AS distance_km
        FROM approved
        ORDER BY distance_km, station_id
        LIMIT 1
    ) w ON true
    WHERE lon BETWEEN 105.7 AND 106.0 AND lat BETWEEN 20.9 AND 21.2
),
hours AS (
    SELECT
        location_id, date_trunc('hour', datetime) AS hour_start, city.lat, city.lon,
        avg(value) FILTER (parameter = 'co') AS co,
        avg(value) FILTER (parameter = 'no2') AS no2,
        avg(value) FILTER (parameter = 'o3') AS o3,
        avg(value) FILTER (parameter = 'pm1') AS pm1,
        avg(value) FILTER (parameter = 'pm10') AS pm10,
        avg(value) FILTER (parameter = 'pm25') AS pm25,
        avg(value) FILTER (parameter = 'so2') AS so2,
        weather_station_id
    FROM measurements JOIN city USING (location_id)
    WHERE value >= 0 AND NOT isnan(value)
        AND parameter IN ('co', 'no2', 'o3', 'pm1', 'pm10', 'pm25', 'so2')
        AND datetime BETWEEN first_time AND coalesce(last_time, TIMESTAMPTZ '2025-01-15 00:00:00Z')
    GROUP BY ALL
)
SELECT
    hours.*,
    if(isnan(temp), NULL, temp) AS temp_ref, if(isnan(rhum), NULL, rhum) AS rhum_ref,
    if(isnan(prcp), NULL, prcp) AS prcp_ref, if(isnan(wdir), NULL, wdir) AS wdir_ref,
    if(isnan(wspd), NULL, wspd) AS wspd_ref, if(isnan(pres), NULL, pres) AS pres_ref
FROM hours
LEFT JOIN (SELECT DISTINCT * FROM weather_observations) reports
    ON station_id = weather_station_id AND time = hour_start
