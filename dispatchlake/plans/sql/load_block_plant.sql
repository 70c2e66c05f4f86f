-- Block-family plant results with owners, provenance and plant type.
SELECT c.Hidro, c.Bloque, c.TipoEtapa, c.CenNum, trim(c.CenNom) AS CenNom, c.CenTip, c.CenBar,
       lower(trim(c.BarNom)) AS BarNom, c.CenQgen, c.CenPgen, c.CenEgen, c.CenInyP, c.CenInyE,
       c.CenRen, c.CenCVar, c.CenCostOp,
       'analyst' AS "User", DATE '2024-01-01' AS DateStudy, 'base' AS NameStudy,
       o.Empresa, o.Participacion, split_part(trim(c.CenNom), '.', 1) AS Type
FROM blk_cen c LEFT JOIN empresas o ON trim(c.CenNom) = o.Central
