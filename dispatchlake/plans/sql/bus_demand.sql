-- Demand energy per bus group of the literal-semantics bus mart.
WITH loc AS (
    SELECT lower(trim(Nombre)) AS BarNom FROM barras
), bus AS (
    SELECT b.Hidro, b.Bloque, lower(trim(b.BarNom)) AS BarNom, b.DemBarE
    FROM blk_bar b JOIN loc ON lower(trim(b.BarNom)) = loc.BarNom
), cal AS (
    SELECT Bloque AS BloqueE, Duracion, Categoria,
           CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE) AS Fecha
    FROM etapas
)
SELECT c.Fecha, c.Categoria, c.Duracion, b.Hidro, b.BarNom,
       'analyst' AS "User", DATE '2024-01-01' AS DateStudy, 'base' AS NameStudy,
       CAST(year(c.Fecha) AS INTEGER) AS Anio,
       sum(b.DemBarE) AS Demanda
FROM bus b JOIN cal c ON b.Bloque = c.BloqueE
GROUP BY c.Fecha, c.Categoria, c.Duracion, b.Hidro, b.BarNom
