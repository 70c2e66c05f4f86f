-- Loaded plant rows (owner repeats kept) with their block's calendar data.
SELECT c.Hidro, c.Bloque, trim(c.CenNom) AS CenNom, lower(trim(c.BarNom)) AS BarNom, c.CenEgen,
       split_part(trim(c.CenNom), '.', 1) AS Type, o.Empresa,
       'analyst' AS "User", DATE '2024-01-01' AS DateStudy, 'base' AS NameStudy,
       e.TipoBlo, e.Duracion, CAST(try_strptime(trim(e.Fecha), '%d/%m/%Y') AS DATE) AS Fecha,
       e.Categoria
FROM blk_cen c
LEFT JOIN empresas o ON trim(c.CenNom) = o.Central
JOIN etapas e ON c.Bloque = e.Bloque
