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
),
o AS (
    SELECT station_id, prev_dateutc AS outage_start, dateutc AS outage_end, gap_s
    FROM gaps WHERE prev_dateutc IS NOT NULL AND gap_s >= 300
),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY gap_s DESC, outage_end) AS rk FROM o)
SELECT station_id, CAST(rk AS INTEGER) AS rank, outage_start, outage_end, CAST(gap_s AS BIGINT) AS gap_s
FROM r WHERE rk <= 5
