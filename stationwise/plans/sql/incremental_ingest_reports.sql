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
accepted AS (
    SELECT arrival_seq, received_at, keys, vals,
        CASE WHEN list_contains(keys, 'PASSKEY') THEN sha256(vals[len(keys) + 1 - list_position(list_reverse(keys), 'PASSKEY')]) ELSE 'default' END AS station_id,
        CAST(strptime(replace(vals[len(keys) + 1 - list_position(list_reverse(keys), 'dateutc')], '+', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS dateutc
    FROM judged WHERE reason IS NULL
),
before AS (SELECT station_id, dateutc, max(arrival_seq) AS stored FROM observations GROUP BY ALL),
landed AS (SELECT station_id, dateutc, max(arrival_seq) AS reported FROM accepted GROUP BY ALL)
SELECT
    CAST(date_trunc('month', dateutc) AS DATE) AS month_utc,
    count(stored) AS n_before,
    count(*) FILTER (stored IS NULL) AS n_added,
    count(*) FILTER (reported > stored) AS n_replaced,
    count(*) AS n_after
FROM before FULL JOIN landed USING (station_id, dateutc)
GROUP BY 1
