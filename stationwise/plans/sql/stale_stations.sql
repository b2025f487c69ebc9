WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, dateutc ORDER BY arrival_seq DESC) AS rn
        FROM observations
    ) WHERE rn = 1
),
last AS (SELECT station_id, max(dateutc) AS last_dateutc FROM cur GROUP BY station_id),
fleet AS (SELECT max(last_dateutc) AS fl FROM last)
SELECT s.station_id, s.tz, l.last_dateutc,
    CAST(date_diff('second', l.last_dateutc, fleet.fl) AS BIGINT) AS silent_s
FROM stations s LEFT JOIN last l USING (station_id) CROSS JOIN fleet
WHERE l.last_dateutc IS NULL OR date_diff('second', l.last_dateutc, fleet.fl) > 86400
