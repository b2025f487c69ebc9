WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, dateutc ORDER BY arrival_seq DESC) AS rn
        FROM observations
    ) WHERE rn = 1
),
placed AS (
    SELECT *, CASE WHEN windspeedmph <= 0 THEN 'calm' WHEN winddir BETWEEN 0 AND 360 THEN
        ['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW'][
            1 + CAST(floor((winddir + 11.25) / 22.5) AS INTEGER) % 16] END AS sector
    FROM cur WHERE windspeedmph IS NOT NULL
),
rose AS (
    SELECT station_id, sector, count(*) AS n, sum(CAST(round(windspeedmph * 1000) AS BIGINT)) AS sm, max(windgustmph) AS gust
    FROM placed WHERE sector IS NOT NULL GROUP BY ALL
)
SELECT station_id, sector, n AS n_readings,
    CAST((2000 * n + sum(n) OVER (PARTITION BY station_id)) // (2 * sum(n) OVER (PARTITION BY station_id)) AS DOUBLE) / 10 AS pct,
    CAST((2 * sm + 100 * n) // (200 * n) AS DOUBLE) / 10 AS avg_wind_mph, gust AS max_gust_mph
FROM rose
