-- Each distinct day-first date text parsed to a date.
SELECT DISTINCT raw, CAST(try_strptime(trim(raw), '%d/%m/%Y') AS DATE) AS Fecha
FROM (SELECT Fecha AS raw FROM etapas UNION ALL SELECT Fecha FROM ordhid)
WHERE raw IS NOT NULL
