-- Hour-weighted spilled flow and inflow of all reservoirs per hydrology number
-- and month, and the spilled share of the inflow.
SELECT TRY_CAST(NULLIF(regexp_extract(trim(m.Hidro), '(\d+)$', 1), '') AS BIGINT) AS Sim,
       CAST(try_strptime(trim(e.Fecha), '%d/%m/%Y') AS DATE) AS Fecha,
       sum(m.EmbQver * e.Duracion) AS Vertimiento, sum(m.EmbAflu * e.Duracion) AS Afluente,
       sum(m.EmbQver * e.Duracion) / NULLIF(sum(m.EmbAflu * e.Duracion), 0) AS fraccion
FROM blk_emb m JOIN etapas e ON m.Bloque = e.Bloque
WHERE m.EmbQver IS NOT NULL AND m.EmbAflu IS NOT NULL
GROUP BY 1, 2
