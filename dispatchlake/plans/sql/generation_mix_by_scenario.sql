-- Energy per plant kind, hydrology number and month, with its share of the month's energy.
WITH mix AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(trim(c.Hidro), '(\d+)$', 1), '') AS BIGINT) AS Sim,
           CAST(try_strptime(trim(e.Fecha), '%d/%m/%Y') AS DATE) AS Fecha,
           trim(c.CenTip) AS CenTip, sum(c.CenEgen) AS Energia
    FROM blk_cen c JOIN etapas e ON c.Bloque = e.Bloque
    GROUP BY 1, 2, 3
)
SELECT Sim, Fecha, CenTip, Energia,
       Energia / NULLIF(sum(Energia) OVER (PARTITION BY Sim, Fecha), 0) AS participacion
FROM mix
