-- Water stored at the end of each month per hydrology number: end volume of
-- every reservoir in the month's last block that has one, summed.
WITH d AS (SELECT DISTINCT * FROM blk_emb), r AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(trim(d.Hidro), '(\d+)$', 1), '') AS BIGINT) AS Sim,
           CAST(try_strptime(trim(e.Fecha), '%d/%m/%Y') AS DATE) AS Fecha,
           d.EmbNum, d.Bloque, avg(d.EmbVfin) AS v
    FROM d JOIN etapas e ON d.Bloque = e.Bloque
    GROUP BY 1, 2, 3, 4
), last AS (
    SELECT Sim, Fecha, EmbNum, arg_max(v, Bloque) AS v FROM r WHERE v IS NOT NULL
    GROUP BY Sim, Fecha, EmbNum
)
SELECT Sim, Fecha, sum(v) AS Volumen, count(*) AS embalses FROM last GROUP BY Sim, Fecha
