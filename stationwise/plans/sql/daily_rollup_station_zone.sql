WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, dateutc ORDER BY arrival_seq DESC) AS rn
        FROM observations
    ) WHERE rn = 1
),
zoned AS (
    SELECT cur.*, CASE WHEN s.tz IN (SELECT name FROM pg_timezone_names()) THEN s.tz ELSE 'America/Los_Angeles' END AS tz
    FROM cur LEFT JOIN stations s USING (station_id)
),
ld AS (SELECT *, CAST(timezone(tz, timezone('UTC', dateutc)) AS DATE) AS day FROM zoned),
bounds AS (
    SELECT station_id, tz, min(day) AS lo, max(day) AS hi FROM ld
    WHERE dateutc >= TIMESTAMP '2023-01-01 00:00:00' GROUP BY station_id, tz
),
spine AS (
    SELECT station_id, tz, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM bounds
),
agg AS (
    SELECT station_id, day, max(dailyrainin) AS rain, count(*) AS n,
        sum(CAST(round(windspeedmph * 1000) AS BIGINT)) AS ws, count(windspeedmph) AS wn,
        max(windgustmph) AS gust, min(tempf) AS min_tempf, max(tempf) AS max_tempf
    FROM ld GROUP BY station_id, day
),
daily AS (
    SELECT spine.station_id, spine.day, spine.tz, CAST(month(spine.day) AS INTEGER) AS month,
        coalesce(rain, 0.0) AS rain_in, CAST(coalesce(n, 0) AS BIGINT) AS n_readings,
        CASE WHEN wn > 0 THEN CAST((2*ws + wn) // (2*wn) AS DOUBLE) / 1000 ELSE 0.0 END AS avg_wind_mph,
        coalesce(gust, 0.0) AS max_gust_mph, min_tempf, max_tempf
    FROM spine LEFT JOIN agg USING (station_id, day)
)
SELECT * FROM daily
