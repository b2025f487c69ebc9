WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, dateutc ORDER BY arrival_seq DESC) AS rn
        FROM observations
    ) WHERE rn = 1
),
x AS (
    SELECT station_id, max(tempf) AS hi, min(tempf) AS lo, max(windgustmph) AS gust, max(windspeedmph) AS wind
    FROM cur GROUP BY station_id
)
SELECT station_id, 'max temp' AS type, dateutc, tempf AS value FROM cur JOIN x USING (station_id) WHERE tempf = hi
UNION ALL
SELECT station_id, 'min temp', dateutc, tempf FROM cur JOIN x USING (station_id) WHERE tempf = lo
UNION ALL
SELECT station_id, 'max wind gust', dateutc, windgustmph FROM cur JOIN x USING (station_id) WHERE windgustmph = gust
UNION ALL
SELECT station_id, 'max wind speed', dateutc, windspeedmph FROM cur JOIN x USING (station_id) WHERE windspeedmph = wind
