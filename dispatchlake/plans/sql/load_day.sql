-- One load day, today's date, in each of the nine tables of a load whose day is left unset.
SELECT t AS "table", CAST(1 AS BIGINT) AS days, current_date AS DateStudy
FROM (VALUES ('bar'), ('cen'), ('lin'), ('ser'), ('emb'), ('eta'), ('barsl'), ('censl'), ('barcen')) v(t)
