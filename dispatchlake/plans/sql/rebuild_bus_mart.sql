-- The literal-semantics bus mart of a warehouse holding the tables as studies 'base' and 'alt',
-- each study's bus rows paired only with its own calendar.
WITH loc AS (
    SELECT lower(trim(Nombre)) AS BarNom FROM barras
), bus AS (
    SELECT b.Hidro, b.Bloque, lower(trim(b.BarNom)) AS BarNom, b.CMgBar, b.DemBarE
    FROM blk_bar b JOIN loc ON lower(trim(b.BarNom)) = loc.BarNom
), cal AS (
    SELECT Bloque AS BloqueE, Duracion, Categoria,
           CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE) AS Fecha
    FROM etapas
)
SELECT c.Fecha, c.Categoria, c.Duracion, b.Hidro, b.BarNom,
       sum(b.CMgBar * c.Duracion) / NULLIF(sum(c.Duracion), 0) AS CMg,
       sum(b.DemBarE) AS Demanda,
       'analyst' AS "User", DATE '2024-01-01' AS DateStudy, s.NameStudy,
       CAST(year(c.Fecha) AS INTEGER) AS Anio
FROM bus b JOIN cal c ON b.Bloque = c.BloqueE
CROSS JOIN (VALUES ('base'), ('alt')) s(NameStudy)
GROUP BY c.Fecha, c.Categoria, c.Duracion, b.Hidro, b.BarNom, s.NameStudy
