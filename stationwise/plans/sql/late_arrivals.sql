WITH d AS (SELECT DISTINCT station_id, arrival_seq, dateutc FROM observations),
m AS (
    SELECT *, max(dateutc) OVER (PARTITION BY station_id ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
    FROM d
)
SELECT station_id, dateutc, arrival_seq, CAST(date_diff('second', dateutc, mx) AS BIGINT) AS lateness_s
FROM m WHERE mx > dateutc
