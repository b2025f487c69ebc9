WITH bound AS (
    SELECT min(arrival_seq) + (max(arrival_seq) - min(arrival_seq)) // 2 AS mid FROM observations
),
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, dateutc ORDER BY arrival_seq DESC) AS rn
        FROM observations WHERE arrival_seq <= (SELECT mid FROM bound)
    ) WHERE rn = 1
)
SELECT * FROM cur
