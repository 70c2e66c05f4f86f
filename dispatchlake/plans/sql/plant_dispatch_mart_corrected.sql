-- Plant hours, dispatch and production per date, hydrology, category and
-- plant, merging all blocks; each plant row counts once.
WITH plant AS (
    SELECT trim(Hidro) AS Hidro, Bloque, trim(CenNom) AS CenNom, lower(trim(BarNom)) AS BarNom, CenEgen
    FROM blk_cen
), cal AS (
    SELECT Bloque AS BloqueE, Duracion, trim(Categoria) AS Categoria,
           CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE) AS Fecha
    FROM etapas
)
SELECT c.Fecha, p.Hidro, c.Categoria, split_part(p.CenNom, '.', 1) AS Type,
       sum(c.Duracion) AS Horas, p.CenNom, p.BarNom,
       sum(p.CenEgen) / NULLIF(sum(c.Duracion), 0) AS Despacho, sum(p.CenEgen) AS Produccion,
       'analyst' AS "User", DATE '2024-01-01' AS DateStudy, 'base' AS NameStudy
FROM plant p JOIN cal c ON p.Bloque = c.BloqueE
GROUP BY c.Fecha, p.Hidro, c.Categoria, p.CenNom, p.BarNom
