WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, dateutc ORDER BY arrival_seq DESC) AS rn
        FROM observations
    ) WHERE rn = 1
),
ld AS (SELECT *, CAST(timezone('America/Los_Angeles', timezone('UTC', dateutc)) AS DATE) AS day FROM cur)
SELECT station_id, day, coalesce(max(dailyrainin), 0.0) AS rain_in, CAST(count(*) AS BIGINT) AS n_readings
FROM ld GROUP BY station_id, day
