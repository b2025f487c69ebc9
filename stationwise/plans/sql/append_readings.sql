WITH split AS (
    SELECT arrival_seq, received_at, payload, string_split(body, '&') AS toks
    FROM (SELECT *, regexp_replace(payload, '^[^=]*[/?]', '') AS body FROM report_log)
),
kv AS (
    SELECT *,
        list_transform(toks, lambda x: split_part(x, '=', 1)) AS keys,
        list_transform(toks, lambda x: substr(x, instr(x, '=') + 1)) AS vals,
        len(list_filter(toks, lambda x: len(string_split(x, '=')) <> 2)) > 0 AS bad_token
    FROM split
),
judged AS (
    SELECT *,
        CASE
            WHEN bad_token THEN 'bad_token'
            WHEN NOT list_contains(keys, 'dateutc') THEN 'missing_time'
            WHEN NOT coalesce(regexp_full_match(replace(CASE WHEN list_contains(keys, 'dateutc') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'dateutc')] END, '+', ' '),
                    '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                AND try_strptime(replace(CASE WHEN list_contains(keys, 'dateutc') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'dateutc')] END, '+', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
                THEN 'bad_time'
        END AS reason
    FROM kv
),
parsed AS (
    SELECT
        CASE WHEN list_contains(keys, 'PASSKEY') THEN sha256(CASE WHEN list_contains(keys, 'PASSKEY') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'PASSKEY')] END) ELSE 'default' END AS station_id,
        arrival_seq,
        CASE WHEN list_contains(keys, 'stationtype') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'stationtype')] END AS stationtype,
        CAST(strptime(replace(CASE WHEN list_contains(keys, 'dateutc') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'dateutc')] END, '+', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS dateutc,
        CASE WHEN isfinite(CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'tempinf') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'tempinf')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'tempinf') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'tempinf')] END, ' ') AS DOUBLE) END) THEN CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'tempinf') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'tempinf')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'tempinf') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'tempinf')] END, ' ') AS DOUBLE) END END AS tempinf,
        CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'humidityin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'humidityin')] END, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'humidityin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'humidityin')] END, ' ') AS INTEGER) END AS humidityin,
        CASE WHEN isfinite(CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'baromrelin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'baromrelin')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'baromrelin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'baromrelin')] END, ' ') AS DOUBLE) END) THEN CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'baromrelin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'baromrelin')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'baromrelin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'baromrelin')] END, ' ') AS DOUBLE) END END AS baromrelin,
        CASE WHEN isfinite(CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'baromabsin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'baromabsin')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'baromabsin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'baromabsin')] END, ' ') AS DOUBLE) END) THEN CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'baromabsin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'baromabsin')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'baromabsin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'baromabsin')] END, ' ') AS DOUBLE) END END AS baromabsin,
        CASE WHEN isfinite(CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'tempf') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'tempf')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'tempf') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'tempf')] END, ' ') AS DOUBLE) END) THEN CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'tempf') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'tempf')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'tempf') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'tempf')] END, ' ') AS DOUBLE) END END AS tempf,
        CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'humidity') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'humidity')] END, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'humidity') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'humidity')] END, ' ') AS INTEGER) END AS humidity,
        CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'winddir') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'winddir')] END, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'winddir') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'winddir')] END, ' ') AS INTEGER) END AS winddir,
        CASE WHEN isfinite(CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'windspeedmph') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'windspeedmph')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'windspeedmph') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'windspeedmph')] END, ' ') AS DOUBLE) END) THEN CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'windspeedmph') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'windspeedmph')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'windspeedmph') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'windspeedmph')] END, ' ') AS DOUBLE) END END AS windspeedmph,
        CASE WHEN isfinite(CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'windgustmph') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'windgustmph')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'windgustmph') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'windgustmph')] END, ' ') AS DOUBLE) END) THEN CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'windgustmph') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'windgustmph')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'windgustmph') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'windgustmph')] END, ' ') AS DOUBLE) END END AS windgustmph,
        CASE WHEN isfinite(CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'maxdailygust') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'maxdailygust')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'maxdailygust') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'maxdailygust')] END, ' ') AS DOUBLE) END) THEN CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'maxdailygust') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'maxdailygust')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'maxdailygust') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'maxdailygust')] END, ' ') AS DOUBLE) END END AS maxdailygust,
        CASE WHEN isfinite(CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'hourlyrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'hourlyrainin')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'hourlyrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'hourlyrainin')] END, ' ') AS DOUBLE) END) THEN CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'hourlyrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'hourlyrainin')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'hourlyrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'hourlyrainin')] END, ' ') AS DOUBLE) END END AS hourlyrainin,
        CASE WHEN isfinite(CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'eventrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'eventrainin')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'eventrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'eventrainin')] END, ' ') AS DOUBLE) END) THEN CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'eventrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'eventrainin')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'eventrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'eventrainin')] END, ' ') AS DOUBLE) END END AS eventrainin,
        CASE WHEN isfinite(CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'dailyrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'dailyrainin')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'dailyrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'dailyrainin')] END, ' ') AS DOUBLE) END) THEN CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'dailyrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'dailyrainin')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'dailyrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'dailyrainin')] END, ' ') AS DOUBLE) END END AS dailyrainin,
        CASE WHEN isfinite(CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'weeklyrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'weeklyrainin')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'weeklyrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'weeklyrainin')] END, ' ') AS DOUBLE) END) THEN CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'weeklyrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'weeklyrainin')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'weeklyrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'weeklyrainin')] END, ' ') AS DOUBLE) END END AS weeklyrainin,
        CASE WHEN isfinite(CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'monthlyrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'monthlyrainin')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'monthlyrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'monthlyrainin')] END, ' ') AS DOUBLE) END) THEN CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'monthlyrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'monthlyrainin')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'monthlyrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'monthlyrainin')] END, ' ') AS DOUBLE) END END AS monthlyrainin,
        CASE WHEN isfinite(CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'totalrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'totalrainin')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'totalrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'totalrainin')] END, ' ') AS DOUBLE) END) THEN CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'totalrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'totalrainin')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'totalrainin') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'totalrainin')] END, ' ') AS DOUBLE) END END AS totalrainin,
        CASE WHEN isfinite(CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'solarradiation') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'solarradiation')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'solarradiation') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'solarradiation')] END, ' ') AS DOUBLE) END) THEN CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'solarradiation') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'solarradiation')] END, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'solarradiation') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'solarradiation')] END, ' ') AS DOUBLE) END END AS solarradiation,
        CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'uv') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'uv')] END, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'uv') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'uv')] END, ' ') AS INTEGER) END AS uv,
        CASE WHEN regexp_full_match(trim(CASE WHEN list_contains(keys, 'batt_co2') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'batt_co2')] END, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CASE WHEN list_contains(keys, 'batt_co2') THEN vals[len(keys) + 1 - list_position(list_reverse(keys), 'batt_co2')] END, ' ') AS INTEGER) END AS batt_co2,
        received_at
    FROM judged WHERE reason IS NULL
)
SELECT station_id, arrival_seq, stationtype, dateutc, tempinf, humidityin, baromrelin, baromabsin, tempf, humidity, winddir, windspeedmph, windgustmph, maxdailygust, hourlyrainin, eventrainin, dailyrainin, weeklyrainin, monthlyrainin, totalrainin, solarradiation, uv, batt_co2, CAST(date_trunc('month', dateutc) AS DATE) AS month_utc FROM parsed
