WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, dateutc ORDER BY arrival_seq DESC) AS rn
        FROM observations
    ) WHERE rn = 1
),
raw AS (
    SELECT station_id, count(*) AS n_rows, count(DISTINCT arrival_seq) AS n_versions
    FROM observations GROUP BY station_id
),
c AS (
    SELECT station_id, count(*) AS n_current,
        count(*) FILTER (WHERE tempf IS NULL) AS n_null_tempf,
        count(*) FILTER (WHERE windspeedmph IS NULL) AS n_null_wind,
        count(*) FILTER (WHERE hourlyrainin IS NULL) AS n_null_rain,
        count(*) FILTER (WHERE dateutc < TIMESTAMP '2023-01-01 00:00:00') AS n_before_2023
    FROM cur GROUP BY station_id
)
SELECT raw.station_id, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_rows - n_versions AS BIGINT) AS n_replays,
    CAST(n_versions - n_current AS BIGINT) AS n_superseded, CAST(n_current AS BIGINT) AS n_current,
    CAST(n_null_tempf AS BIGINT) AS n_null_tempf, CAST(n_null_wind AS BIGINT) AS n_null_wind,
    CAST(n_null_rain AS BIGINT) AS n_null_rain, CAST(n_before_2023 AS BIGINT) AS n_before_2023
FROM raw JOIN c USING (station_id)
