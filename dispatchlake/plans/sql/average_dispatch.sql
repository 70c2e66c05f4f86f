-- Production divided by hours per plant group, grouped with literal semantics.
WITH plant AS (
    SELECT c.Hidro, c.Bloque, trim(c.CenNom) AS CenNom, lower(trim(c.BarNom)) AS BarNom, c.CenEgen
    FROM blk_cen c LEFT JOIN empresas o ON trim(c.CenNom) = o.Central
), cal AS (
    SELECT Bloque AS BloqueE, Duracion, Categoria,
           CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE) AS Fecha
    FROM etapas
)
SELECT c.Fecha, p.Hidro, p.CenNom, p.BarNom,
       'analyst' AS "User", DATE '2024-01-01' AS DateStudy, 'base' AS NameStudy,
       sum(p.CenEgen) / NULLIF(sum(c.Duracion), 0) AS Despacho
FROM plant p JOIN cal c ON p.Bloque = c.BloqueE
GROUP BY c.Fecha, p.Hidro, c.Categoria, c.Duracion, p.CenNom, p.BarNom, p.CenEgen
