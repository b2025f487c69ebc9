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
g AS (SELECT station_id, gap_s FROM gaps WHERE prev_dateutc IS NOT NULL),
st AS (SELECT station_id, count(*) - 1 AS n_gaps FROM cur GROUP BY station_id),
ranked AS (SELECT station_id, gap_s, row_number() OVER (PARTITION BY station_id ORDER BY gap_s) AS pos, count(*) OVER (PARTITION BY station_id) AS n FROM g),
agg AS (
    SELECT station_id, min(gap_s) AS mn, max(gap_s) AS mx,
        max(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN gap_s END) AS md
    FROM ranked GROUP BY station_id
)
SELECT st.station_id, CAST(n_gaps AS BIGINT) AS n_gaps, CAST(mn AS BIGINT) AS min_gap_s,
    CAST(md AS BIGINT) AS median_gap_s, CAST(mx AS BIGINT) AS max_gap_s
FROM st LEFT JOIN agg USING (station_id)
