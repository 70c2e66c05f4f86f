-- Corrected plant price mart: each plant group meets its one bus group, then
-- the hydrology rank by the label's trailing digits.
WITH bus AS (
    SELECT trim(Hidro) AS Hidro, Bloque, lower(trim(BarNom)) AS BarNom, CMgBar
    FROM blk_bar
), plant AS (
    SELECT trim(Hidro) AS Hidro, Bloque, trim(CenNom) AS CenNom, lower(trim(BarNom)) AS BarNom, CenEgen
    FROM blk_cen
), cal AS (
    SELECT Bloque AS BloqueE, Duracion, trim(Categoria) AS Categoria,
           CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE) AS Fecha
    FROM etapas
), barsl AS (
    SELECT c.Fecha, c.Categoria, b.Hidro, b.BarNom,
           sum(b.CMgBar * c.Duracion)
             / NULLIF(sum(CASE WHEN b.CMgBar IS NOT NULL THEN c.Duracion END), 0) AS CMg
    FROM bus b JOIN cal c ON b.Bloque = c.BloqueE
    GROUP BY c.Fecha, c.Categoria, b.Hidro, b.BarNom
), censl AS (
    SELECT c.Fecha, p.Hidro, c.Categoria, p.CenNom, p.BarNom, sum(p.CenEgen) AS Produccion
    FROM plant p JOIN cal c ON p.Bloque = c.BloqueE
    GROUP BY c.Fecha, p.Hidro, c.Categoria, p.CenNom, p.BarNom
), rnk AS (
    SELECT CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE) AS Fecha, Sim, "Index" FROM ordhid
)
SELECT p.Fecha, p.Hidro, p.Categoria, p.CenNom, p.BarNom, b.CMg, p.Produccion, r."Index" AS ordhid,
       'analyst' AS "User", DATE '2024-01-01' AS DateStudy, 'base' AS NameStudy
FROM censl p
JOIN barsl b ON p.BarNom = b.BarNom AND p.Fecha = b.Fecha AND p.Categoria = b.Categoria
            AND p.Hidro = b.Hidro
LEFT JOIN rnk r ON p.Fecha = r.Fecha
               AND TRY_CAST(NULLIF(regexp_extract(p.Hidro, '(\d+)$', 1), '') AS BIGINT) = r.Sim
