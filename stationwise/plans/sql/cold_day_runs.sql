WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, dateutc ORDER BY arrival_seq DESC) AS rn
        FROM observations
    ) WHERE rn = 1
),
ld AS (SELECT *, CAST(timezone('America/Los_Angeles', timezone('UTC', dateutc)) AS DATE) AS day FROM cur),
bounds AS (
    SELECT station_id, min(day) AS lo, max(day) AS hi FROM ld
    WHERE dateutc >= TIMESTAMP '2023-01-01 00:00:00' GROUP BY station_id
),
spine AS (
    SELECT station_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM bounds
),
agg AS (
    SELECT station_id, day, max(dailyrainin) AS rain, count(*) AS n,
        sum(CAST(round(windspeedmph * 1000) AS BIGINT)) AS ws, count(windspeedmph) AS wn,
        max(windgustmph) AS gust, min(tempf) AS min_tempf, max(tempf) AS max_tempf
    FROM ld GROUP BY station_id, day
),
daily AS (
    SELECT spine.station_id, spine.day, CAST(month(spine.day) AS INTEGER) AS month,
        coalesce(rain, 0.0) AS rain_in, CAST(coalesce(n, 0) AS BIGINT) AS n_readings,
        CASE WHEN wn > 0 THEN CAST((2*ws + wn) // (2*wn) AS DOUBLE) / 1000 ELSE 0.0 END AS avg_wind_mph,
        coalesce(gust, 0.0) AS max_gust_mph, min_tempf, max_tempf
    FROM spine LEFT JOIN agg USING (station_id, day)
),
f AS (SELECT *, coalesce(min_tempf <= 45, false) AS ok FROM daily),
s AS (SELECT *, ok AND NOT coalesce(lag(ok) OVER (PARTITION BY station_id ORDER BY day), false) AS st FROM f),
n AS (SELECT *, sum(CAST(st AS BIGINT)) OVER (PARTITION BY station_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS run_id FROM s)
SELECT station_id, CAST(run_id AS BIGINT) AS run_id, min(day) AS first_day, max(day) AS last_day,
    CAST(count(*) AS BIGINT) AS days
FROM n WHERE ok GROUP BY station_id, run_id
