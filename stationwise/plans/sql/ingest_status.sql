WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, dateutc ORDER BY arrival_seq DESC) AS rn
        FROM observations
    ) WHERE rn = 1
)
SELECT station_id, CAST(count(*) AS BIGINT) AS n_readings,
    arg_max_null(dateutc, arrival_seq) AS last_dateutc, arg_max_null(tempf, arrival_seq) AS tempf,
    arg_max_null(tempinf, arrival_seq) AS tempinf, arg_max_null(windspeedmph, arrival_seq) AS windspeedmph,
    arg_max_null(windgustmph, arrival_seq) AS windgustmph, arg_max_null(hourlyrainin, arrival_seq) AS hourlyrainin
FROM cur GROUP BY station_id
