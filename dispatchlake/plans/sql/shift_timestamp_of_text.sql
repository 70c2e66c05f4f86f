-- Each distinct timestamp text parsed as wall-clock time and moved back four hours.
SELECT DISTINCT raw,
       CASE WHEN regexp_full_match(substr(trim(raw), 1, 19), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(substr(trim(raw), 1, 19), '%Y-%m-%d %H:%M:%S') END
         - INTERVAL 4 HOUR AS Date
FROM (SELECT Date AS raw FROM ts_bar UNION ALL SELECT Date FROM ts_cen UNION ALL SELECT Date FROM ts_emb)
WHERE raw IS NOT NULL
