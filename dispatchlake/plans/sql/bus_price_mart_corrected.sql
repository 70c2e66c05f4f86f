-- Bus price and demand per date, category, hydrology and bus over all blocks
-- of the group, price weighted by the hours that have a price.
WITH bus AS (
    SELECT trim(Hidro) AS Hidro, Bloque, lower(trim(BarNom)) AS BarNom, CMgBar, DemBarE
    FROM blk_bar
), cal AS (
    SELECT Bloque AS BloqueE, Duracion, trim(Categoria) AS Categoria,
           CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE) AS Fecha
    FROM etapas
)
SELECT c.Fecha, c.Categoria, sum(c.Duracion) AS Duracion, b.Hidro, b.BarNom,
       sum(b.CMgBar * c.Duracion)
         / NULLIF(sum(CASE WHEN b.CMgBar IS NOT NULL THEN c.Duracion END), 0) AS CMg,
       sum(b.DemBarE) AS Demanda,
       'analyst' AS "User", DATE '2024-01-01' AS DateStudy, 'base' AS NameStudy,
       CAST(year(c.Fecha) AS INTEGER) AS Anio
FROM bus b JOIN cal c ON b.Bloque = c.BloqueE
GROUP BY c.Fecha, c.Categoria, b.Hidro, b.BarNom
