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
)
SELECT station_id, CAST(year(day) AS INTEGER) AS year, month, count(*) AS total_days,
    count(*) FILTER (n_readings > 0) AS observed_days,
    CAST(sign(sum(CAST(round(max_tempf * 1000) AS BIGINT))) * ((2 * abs(sum(CAST(round(max_tempf * 1000) AS BIGINT))) + 100 * count(max_tempf)) // (200 * count(max_tempf))) AS DOUBLE) / 10 AS mean_max_tempf,
    CAST(sign(sum(CAST(round(min_tempf * 1000) AS BIGINT))) * ((2 * abs(sum(CAST(round(min_tempf * 1000) AS BIGINT))) + 100 * count(min_tempf)) // (200 * count(min_tempf))) AS DOUBLE) / 10 AS mean_min_tempf,
    max(max_tempf) AS max_tempf, first(day ORDER BY max_tempf DESC, day) FILTER (max_tempf IS NOT NULL) AS max_tempf_day,
    min(min_tempf) AS min_tempf, first(day ORDER BY min_tempf, day) FILTER (min_tempf IS NOT NULL) AS min_tempf_day,
    CAST(sum(CAST(round(rain_in * 1000) AS BIGINT)) AS DOUBLE) / 1000 AS rain_in,
    max(max_gust_mph) AS max_gust_mph, first(day ORDER BY max_gust_mph DESC, day) FILTER (max_gust_mph <> 0) AS max_gust_day,
    count(*) FILTER (rain_in > 0) AS rainy_days, count(*) FILTER (avg_wind_mph >= 5) AS windy_days,
    count(*) FILTER (min_tempf <= 45) AS cold_days
FROM daily GROUP BY ALL
