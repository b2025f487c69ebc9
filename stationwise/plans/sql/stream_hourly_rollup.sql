WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, dateutc ORDER BY arrival_seq DESC) AS rn
        FROM observations
    ) WHERE rn = 1
),
agg AS (
    SELECT station_id, date_trunc('hour', dateutc) AS hour, count(dailyrainin) AS nr,
        round((max(dailyrainin) - min(dailyrainin)) * 1000) / 1000 AS rain,
        sum(CAST(round(windspeedmph * 1000) AS BIGINT)) AS ws, count(windspeedmph) AS wn,
        max(windgustmph) AS gust, min(tempf) AS min_tempf, max(tempf) AS max_tempf
    FROM cur WHERE dateutc >= TIMESTAMP '2023-01-01 00:00:00' GROUP BY ALL
)
SELECT station_id, hour, CAST(month(hour) AS INTEGER) AS month, CAST(nr AS BIGINT) AS n_rain_readings,
    coalesce(rain, 0.0) AS rain_in, CASE WHEN wn > 0 THEN CAST((2*ws + wn) // (2*wn) AS DOUBLE) / 1000 ELSE 0.0 END AS avg_wind_mph,
    coalesce(gust, 0.0) AS max_gust_mph, min_tempf, max_tempf
FROM agg
