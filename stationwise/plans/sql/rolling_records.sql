WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, dateutc ORDER BY arrival_seq DESC) AS rn
        FROM observations
    ) WHERE rn = 1
),
zoned AS (
    SELECT cur.*, CASE WHEN s.tz IN (SELECT name FROM pg_timezone_names()) THEN s.tz ELSE 'America/Los_Angeles' END AS tz
    FROM cur LEFT JOIN stations s USING (station_id)
),
ld AS (SELECT *, CAST(timezone(tz, timezone('UTC', dateutc)) AS DATE) AS day FROM zoned),
steps AS (
    SELECT station_id, dateutc, greatest(0, CAST(round(dailyrainin * 1000000) AS HUGEINT) - greatest(0, coalesce(
        max(CAST(round(dailyrainin * 1000000) AS HUGEINT)) OVER (PARTITION BY station_id, day ORDER BY dateutc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS step
    FROM ld WHERE dailyrainin IS NOT NULL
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
segments AS (
    SELECT station_id, dateutc, windspeedmph,
    max(CASE WHEN seg_start THEN dateutc END) OVER (PARTITION BY station_id ORDER BY dateutc ROWS UNBOUNDED PRECEDING) AS segment_start
FROM gaps
),
windows AS (
    SELECT station_id, 'rain 24 h' AS record, dateutc, (sum(step) OVER w + 500) // 1000 AS thousandths
    FROM cur LEFT JOIN steps USING (station_id, dateutc)
    WINDOW w AS (PARTITION BY station_id ORDER BY dateutc RANGE BETWEEN INTERVAL 86399 SECOND PRECEDING AND CURRENT ROW)
    UNION ALL
    SELECT station_id, 'wind 3 h', dateutc, CASE WHEN segment_start <= dateutc - INTERVAL 3 HOUR AND count(windspeedmph) OVER w > 0
        THEN (2 * sum(CAST(round(windspeedmph * 1000) AS HUGEINT)) OVER w + count(windspeedmph) OVER w) // (2 * count(windspeedmph) OVER w) END
    FROM segments
    WINDOW w AS (PARTITION BY station_id ORDER BY dateutc RANGE BETWEEN INTERVAL 10799 SECOND PRECEDING AND CURRENT ROW)
)
SELECT station_id, record, CAST(thousandths AS DOUBLE) / 1000 AS value, dateutc AS window_end
FROM windows WHERE thousandths IS NOT NULL AND dateutc >= TIMESTAMP '2023-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY station_id, record ORDER BY thousandths DESC, dateutc) = 1
