WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, dateutc ORDER BY arrival_seq DESC) AS rn
        FROM observations
    ) WHERE rn = 1
),
prev AS (
    SELECT *, lag(dateutc) OVER (PARTITION BY station_id ORDER BY dateutc) AS prev_dateutc FROM cur
),
gaps AS (
    SELECT *,
        coalesce(date_diff('second', prev_dateutc, dateutc), 0) AS gap_s,
        prev_dateutc IS NULL OR date_diff('second', prev_dateutc, dateutc) >= 300 AS seg_start
    FROM prev
)
SELECT station_id, dateutc,
    max(CASE WHEN seg_start THEN dateutc END) OVER (PARTITION BY station_id ORDER BY dateutc ROWS UNBOUNDED PRECEDING) AS segment_start
FROM gaps
