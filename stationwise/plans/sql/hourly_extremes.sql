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
x AS (
    SELECT station_id, max(max_gust_mph) AS g, max(avg_wind_mph) AS w, max(rain_in) AS r,
        min(min_tempf) AS lo, max(max_tempf) AS hi
    FROM hourly GROUP BY station_id
),
t AS (
    SELECT 'max wind gust' AS type, h.* FROM hourly h JOIN x USING (station_id) WHERE max_gust_mph = g
    UNION ALL SELECT 'max wind speed', h.* FROM hourly h JOIN x USING (station_id) WHERE avg_wind_mph = w
    UNION ALL SELECT 'rain', h.* FROM hourly h JOIN x USING (station_id) WHERE rain_in = r
    UNION ALL SELECT 'min temp', h.* FROM hourly h JOIN x USING (station_id) WHERE min_tempf = lo
    UNION ALL SELECT 'max temp', h.* FROM hourly h JOIN x USING (station_id) WHERE max_tempf = hi
)
SELECT station_id, type, hour, month, n_rain_readings, rain_in, avg_wind_mph, max_gust_mph, min_tempf, max_tempf FROM t
