-- Plant results with owner columns by exact plant name; unmatched plants keep null owners.
SELECT c.Hidro, c.Bloque, c.CenNum, trim(c.CenNom) AS CenNom, c.CenEgen, o.Empresa, o.Participacion
FROM blk_cen c LEFT JOIN empresas o ON trim(c.CenNom) = o.Central
