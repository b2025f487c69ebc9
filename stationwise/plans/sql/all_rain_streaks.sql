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
flags AS (
    SELECT *,
        coalesce(hourlyrainin > 0, false) AS rain_ok,
        coalesce(windspeedmph > 0, false) AS wind_ok
    FROM gaps
),
starts AS (
    SELECT *,
        rain_ok AND (seg_start OR NOT coalesce(lag(rain_ok) OVER w, false)) AS rain_start,
        wind_ok AND (seg_start OR NOT coalesce(lag(wind_ok) OVER w, false)) AS wind_start
    FROM flags WINDOW w AS (PARTITION BY station_id ORDER BY dateutc)
),
labelled AS (
    SELECT *,
        row_number() OVER w AS reading_no,
        CASE WHEN rain_ok THEN sum(CAST(rain_start AS BIGINT)) OVER w END AS rain_run,
        CASE WHEN wind_ok THEN sum(CAST(wind_start AS BIGINT)) OVER w END AS wind_run
    FROM starts WINDOW w AS (PARTITION BY station_id ORDER BY dateutc ROWS UNBOUNDED PRECEDING)
),
runs AS (
    SELECT station_id, rain_run AS run, min(dateutc) AS s, max(dateutc) AS e,
        sum(CAST(round(hourlyrainin * 1000) AS BIGINT)) AS sm, count(hourlyrainin) AS n, max(hourlyrainin) AS mx
    FROM labelled WHERE rain_run IS NOT NULL GROUP BY ALL
),
sp AS (
    SELECT *, date_diff('second', s, e) AS duration_s FROM runs
    WHERE date_diff('second', s, e) >= 600
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY duration_s DESC, s) AS rk FROM sp)
SELECT station_id, CAST(rk AS INTEGER) AS rank, timezone('America/Los_Angeles', timezone('UTC', s)) AS started_local, timezone('America/Los_Angeles', timezone('UTC', e)) AS ended_local,
    CAST((2*sm + 100*n) // (200*n) AS DOUBLE) / 10 AS avg_value, round(mx, 4) AS max_value, CAST(duration_s AS BIGINT) AS duration_s,
    printf('%02d:%02d:%02d', duration_s // 3600, (duration_s % 3600) // 60, duration_s % 60) AS duration_hms
FROM ranked
