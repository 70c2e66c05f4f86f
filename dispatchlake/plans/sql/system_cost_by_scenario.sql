-- Operating cost and energy of the whole system per hydrology number and month.
SELECT TRY_CAST(NULLIF(regexp_extract(trim(c.Hidro), '(\d+)$', 1), '') AS BIGINT) AS Sim,
       CAST(try_strptime(trim(e.Fecha), '%d/%m/%Y') AS DATE) AS Fecha,
       sum(c.CenCostOp) AS Costo, sum(c.CenEgen) AS Energia
FROM blk_cen c JOIN etapas e ON c.Bloque = e.Bloque
GROUP BY 1, 2
