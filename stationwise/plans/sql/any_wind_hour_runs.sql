WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, dateutc ORDER BY arrival_seq DESC) AS rn
        FROM observations
    ) WHERE rn = 1
),
bounds AS (
    SELECT station_id, date_trunc('day', min(dateutc)) AS lo, date_trunc('hour', max(dateutc)) AS hi
    FROM cur WHERE dateutc >= TIMESTAMP '2023-01-01 00:00:00' GROUP BY station_id
),
spine AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM bounds),
agg AS (
    SELECT station_id, date_trunc('hour', dateutc) AS hour, count(dailyrainin) AS nr,
        round((max(dailyrainin) - min(dailyrainin)) * 1000) / 1000 AS rain,
        sum(CAST(round(windspeedmph * 1000) AS BIGINT)) AS ws, count(windspeedmph) AS wn,
        max(windgustmph) AS gust, min(tempf) AS min_tempf, max(tempf) AS max_tempf
    FROM cur GROUP BY ALL
),
hourly AS (
    SELECT spine.station_id, spine.hour, CAST(month(spine.hour) AS INTEGER) AS month,
        CAST(coalesce(nr, 0) AS BIGINT) AS n_rain_readings, coalesce(rain, 0.0) AS rain_in,
        CASE WHEN wn > 0 THEN CAST((2*ws + wn) // (2*wn) AS DOUBLE) / 1000 ELSE 0.0 END AS avg_wind_mph,
        coalesce(gust, 0.0) AS max_gust_mph, min_tempf, max_tempf
    FROM spine LEFT JOIN agg USING (station_id, hour)
),
f AS (SELECT *, coalesce(avg_wind_mph > 0, false) AS ok FROM hourly),
s AS (SELECT *, ok AND NOT coalesce(lag(ok) OVER (PARTITION BY station_id ORDER BY hour), false) AS st FROM f),
n AS (SELECT *, sum(CAST(st AS BIGINT)) OVER (PARTITION BY station_id ORDER BY hour ROWS UNBOUNDED PRECEDING) AS run_id FROM s),
runs AS (
    SELECT station_id, run_id, min(hour) AS first_hour, max(hour) AS last_hour, CAST(count(*) AS BIGINT) AS hours,
        min(avg_wind_mph) AS min_wind_mph, min(min_tempf) AS min_tempf, max(max_tempf) AS max_tempf
    FROM n WHERE ok GROUP BY station_id, run_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY hours DESC, first_hour) AS rk FROM runs)
SELECT station_id, 'any wind' AS label, CAST(rk AS INTEGER) AS rank, first_hour, last_hour, hours,
    min_wind_mph, min_tempf, max_tempf
FROM r WHERE rk <= 5
