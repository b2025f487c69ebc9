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
steps AS (
    SELECT station_id, dateutc, greatest(0, CAST(round(dailyrainin * 1000000) AS HUGEINT) - greatest(0, coalesce(
        max(CAST(round(dailyrainin * 1000000) AS HUGEINT)) OVER (PARTITION BY station_id, day ORDER BY dateutc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS step
    FROM ld WHERE dailyrainin IS NOT NULL
)
SELECT station_id, date_trunc('hour', dateutc) AS hour, count(*) AS n_rain_readings, CAST((sum(step) + 500) // 1000 AS DOUBLE) / 1000 AS rain_in
FROM steps WHERE dateutc >= TIMESTAMP '2023-01-01 00:00:00' GROUP BY ALL
