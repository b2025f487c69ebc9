WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, dateutc ORDER BY arrival_seq DESC) AS rn
        FROM observations
    ) WHERE rn = 1
),
top AS (SELECT station_id AS reference_id FROM cur GROUP BY station_id ORDER BY count(*) DESC, station_id LIMIT 1),
reference AS (SELECT cur.* FROM cur JOIN top ON station_id = reference_id),
pairs AS (
    SELECT o.station_id, o.dateutc, r.dateutc AS partner,
        CAST(round(o.tempf * 1000) AS HUGEINT) - CAST(round(r.tempf * 1000) AS HUGEINT) AS d_tempf,
        CAST(round(o.humidity * 1000) AS HUGEINT) - CAST(round(r.humidity * 1000) AS HUGEINT) AS d_humidity,
        CAST(round(o.baromrelin * 1000) AS HUGEINT) - CAST(round(r.baromrelin * 1000) AS HUGEINT) AS d_baromrelin
    FROM (SELECT *, dateutc AS at FROM cur WHERE station_id NOT IN (FROM top)) o
    LEFT JOIN (SELECT *, lead(dateutc, 1, TIMESTAMP '9999-01-01') OVER (ORDER BY dateutc) AS until FROM reference) r
        ON o.dateutc >= r.dateutc AND o.dateutc < r.until AND o.dateutc < r.dateutc + INTERVAL 300 SECOND
)
SELECT station_id, CAST(date_trunc('month', dateutc) AS DATE) AS month_utc, reference_id, count(*) AS n_readings, count(partner) AS n_paired,
    CASE WHEN count(d_tempf) > 0 THEN CAST(sign(sum(d_tempf)) * ((2 * abs(sum(d_tempf)) + count(d_tempf)) // (2 * count(d_tempf))) AS DOUBLE) / 1000 END AS mean_tempf_diff,
    CASE WHEN count(d_humidity) > 0 THEN CAST(sign(sum(d_humidity)) * ((2 * abs(sum(d_humidity)) + count(d_humidity)) // (2 * count(d_humidity))) AS DOUBLE) / 1000 END AS mean_humidity_diff,
    CASE WHEN count(d_baromrelin) > 0 THEN CAST(sign(sum(d_baromrelin)) * ((2 * abs(sum(d_baromrelin)) + count(d_baromrelin)) // (2 * count(d_baromrelin))) AS DOUBLE) / 1000 END AS mean_baromrelin_diff
FROM pairs, top GROUP BY ALL
