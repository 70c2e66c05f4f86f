-- Literal-semantics plant groups with the rank of their hydrology and month, the
-- scenario number being the second space-separated piece of the label.
WITH plant AS (
    SELECT c.Hidro, c.Bloque, trim(c.CenNom) AS CenNom, lower(trim(c.BarNom)) AS BarNom, c.CenEgen
    FROM blk_cen c LEFT JOIN empresas o ON trim(c.CenNom) = o.Central
), cal AS (
    SELECT Bloque AS BloqueE, Duracion, Categoria,
           CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE) AS Fecha
    FROM etapas
), censl AS (
    SELECT c.Fecha, p.Hidro, p.CenNom, sum(p.CenEgen) AS Produccion
    FROM plant p JOIN cal c ON p.Bloque = c.BloqueE
    GROUP BY c.Fecha, p.Hidro, c.Categoria, c.Duracion, p.CenNom, p.BarNom, p.CenEgen
), rnk AS (
    SELECT CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE) AS Fecha, Sim, "Index" FROM ordhid
)
SELECT p.Fecha, p.Hidro, p.CenNom, p.Produccion, r."Index" AS ordhid
FROM censl p
LEFT JOIN rnk r ON p.Fecha = r.Fecha
               AND TRY_CAST(string_split(p.Hidro, ' ')[2] AS BIGINT) = r.Sim
