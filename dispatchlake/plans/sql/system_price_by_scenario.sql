-- Demand-weighted system marginal cost per hydrology number and month.
SELECT TRY_CAST(NULLIF(regexp_extract(trim(b.Hidro), '(\d+)$', 1), '') AS BIGINT) AS Sim,
       CAST(try_strptime(trim(e.Fecha), '%d/%m/%Y') AS DATE) AS Fecha,
       sum(b.CMgBar * b.DemBarE) / NULLIF(sum(b.DemBarE), 0) AS CMgSistema,
       sum(b.DemBarE) AS Demanda
FROM blk_bar b JOIN etapas e ON b.Bloque = e.Bloque
WHERE b.CMgBar IS NOT NULL AND b.DemBarE IS NOT NULL
GROUP BY 1, 2
