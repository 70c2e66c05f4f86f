-- Literal-semantics plant groups paired with every bus group of their bus, date,
-- category and hydrology.
WITH bus AS (
    SELECT b.Hidro, b.Bloque, lower(trim(b.BarNom)) AS BarNom, b.CMgBar
    FROM blk_bar b JOIN barras l ON lower(trim(b.BarNom)) = lower(trim(l.Nombre))
), plant AS (
    SELECT c.Hidro, c.Bloque, trim(c.CenNom) AS CenNom, lower(trim(c.BarNom)) AS BarNom, c.CenEgen
    FROM blk_cen c LEFT JOIN empresas o ON trim(c.CenNom) = o.Central
), cal AS (
    SELECT Bloque AS BloqueE, Duracion, Categoria,
           CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE) AS Fecha
    FROM etapas
), barsl AS (
    SELECT c.Fecha, c.Categoria, c.Duracion, b.Hidro, b.BarNom,
           sum(b.CMgBar * c.Duracion) / NULLIF(sum(c.Duracion), 0) AS CMg
    FROM bus b JOIN cal c ON b.Bloque = c.BloqueE
    GROUP BY c.Fecha, c.Categoria, c.Duracion, b.Hidro, b.BarNom
), censl AS (
    SELECT c.Fecha, p.Hidro, c.Categoria, p.CenNom, p.BarNom, sum(p.CenEgen) AS Produccion
    FROM plant p JOIN cal c ON p.Bloque = c.BloqueE
    GROUP BY c.Fecha, p.Hidro, c.Categoria, c.Duracion, p.CenNom, p.BarNom, p.CenEgen
)
SELECT p.Fecha, p.Hidro, p.Categoria, p.CenNom, p.BarNom, b.CMg, p.Produccion,
       'analyst' AS "User", DATE '2024-01-01' AS DateStudy, 'base' AS NameStudy
FROM censl p
JOIN barsl b ON p.BarNom = b.BarNom AND p.Fecha = b.Fecha AND p.Categoria = b.Categoria
            AND p.Hidro = b.Hidro
