-- Transported energy, losses and hydrology count per line and month.
SELECT l.LinNum, CAST(try_strptime(trim(e.Fecha), '%d/%m/%Y') AS DATE) AS Fecha,
       sum(abs(l.LinFluE)) AS Flujo, sum(l.LinPerE) AS Perdidas,
       count(DISTINCT trim(l.Hidro)) AS hidrologias
FROM blk_lin l JOIN etapas e ON l.Bloque = e.Bloque
GROUP BY 1, 2
