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
wind AS (SELECT station_id, wind_run, min(dateutc) AS wind_start, max(dateutc) AS wind_end FROM labelled WHERE wind_run IS NOT NULL GROUP BY ALL),
rain AS (SELECT station_id, rain_run, min(dateutc) AS rain_start, max(dateutc) AS rain_end FROM labelled WHERE rain_run IS NOT NULL GROUP BY ALL)
SELECT w.station_id, min(dateutc) AS storm_start, max(dateutc) AS storm_end, date_diff('second', min(dateutc), max(dateutc)) AS duration_s,
    wind_start, wind_end, rain_start, rain_end, max(windgustmph) AS max_gust_mph, max(hourlyrainin) AS max_hourlyrainin
FROM wind w
JOIN rain r ON r.station_id = w.station_id AND rain_start <= wind_end AND wind_start <= rain_end
JOIN cur c ON c.station_id = w.station_id AND c.dateutc BETWEEN greatest(wind_start, rain_start) AND least(wind_end, rain_end)
WHERE date_diff('second', wind_start, wind_end) >= 1800 AND date_diff('second', rain_start, rain_end) >= 600
GROUP BY ALL
