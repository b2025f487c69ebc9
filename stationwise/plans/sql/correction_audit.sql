WITH v AS (SELECT DISTINCT * FROM observations),
k AS (
    SELECT station_id, dateutc, count(DISTINCT arrival_seq) AS n_versions,
        min(arrival_seq) AS first_arrival_seq, max(arrival_seq) AS last_arrival_seq
    FROM v GROUP BY station_id, dateutc HAVING count(DISTINCT arrival_seq) >= 2
),
f AS (SELECT k.*, a.* EXCLUDE (station_id, dateutc, arrival_seq) FROM k JOIN v a ON a.station_id = k.station_id AND a.dateutc = k.dateutc AND a.arrival_seq = k.first_arrival_seq),
l AS (SELECT a.* FROM k JOIN v a ON a.station_id = k.station_id AND a.dateutc = k.dateutc AND a.arrival_seq = k.last_arrival_seq),
fl AS (SELECT DISTINCT ON (station_id, dateutc) * FROM f),
ll AS (SELECT DISTINCT ON (station_id, dateutc) * FROM l)
SELECT fl.station_id, fl.dateutc, CAST(fl.n_versions AS BIGINT) AS n_versions, fl.first_arrival_seq, fl.last_arrival_seq,
    list_filter([CASE WHEN fl.baromabsin IS DISTINCT FROM ll.baromabsin THEN 'baromabsin' END,
        CASE WHEN fl.baromrelin IS DISTINCT FROM ll.baromrelin THEN 'baromrelin' END,
        CASE WHEN fl.batt_co2 IS DISTINCT FROM ll.batt_co2 THEN 'batt_co2' END,
        CASE WHEN fl.dailyrainin IS DISTINCT FROM ll.dailyrainin THEN 'dailyrainin' END,
        CASE WHEN fl.eventrainin IS DISTINCT FROM ll.eventrainin THEN 'eventrainin' END,
        CASE WHEN fl.hourlyrainin IS DISTINCT FROM ll.hourlyrainin THEN 'hourlyrainin' END,
        CASE WHEN fl.humidity IS DISTINCT FROM ll.humidity THEN 'humidity' END,
        CASE WHEN fl.humidityin IS DISTINCT FROM ll.humidityin THEN 'humidityin' END,
        CASE WHEN fl.maxdailygust IS DISTINCT FROM ll.maxdailygust THEN 'maxdailygust' END,
        CASE WHEN fl.monthlyrainin IS DISTINCT FROM ll.monthlyrainin THEN 'monthlyrainin' END,
        CASE WHEN fl.solarradiation IS DISTINCT FROM ll.solarradiation THEN 'solarradiation' END,
        CASE WHEN fl.stationtype IS DISTINCT FROM ll.stationtype THEN 'stationtype' END,
        CASE WHEN fl.tempf IS DISTINCT FROM ll.tempf THEN 'tempf' END,
        CASE WHEN fl.tempinf IS DISTINCT FROM ll.tempinf THEN 'tempinf' END,
        CASE WHEN fl.totalrainin IS DISTINCT FROM ll.totalrainin THEN 'totalrainin' END,
        CASE WHEN fl.uv IS DISTINCT FROM ll.uv THEN 'uv' END,
        CASE WHEN fl.weeklyrainin IS DISTINCT FROM ll.weeklyrainin THEN 'weeklyrainin' END,
        CASE WHEN fl.winddir IS DISTINCT FROM ll.winddir THEN 'winddir' END,
        CASE WHEN fl.windgustmph IS DISTINCT FROM ll.windgustmph THEN 'windgustmph' END,
        CASE WHEN fl.windspeedmph IS DISTINCT FROM ll.windspeedmph THEN 'windspeedmph' END], lambda x: x IS NOT NULL) AS changed
FROM fl JOIN ll USING (station_id, dateutc)
