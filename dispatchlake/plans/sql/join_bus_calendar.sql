-- Loaded bus rows with their block's type, hours, date and category.
SELECT b.Hidro, b.Bloque, lower(trim(b.BarNom)) AS BarNom, b.CMgBar, b.DemBarE,
       'analyst' AS "User", DATE '2024-01-01' AS DateStudy, 'base' AS NameStudy,
       e.TipoBlo, e.Duracion, CAST(try_strptime(trim(e.Fecha), '%d/%m/%Y') AS DATE) AS Fecha,
       e.Categoria
FROM blk_bar b
JOIN barras l ON lower(trim(b.BarNom)) = lower(trim(l.Nombre))
JOIN etapas e ON b.Bloque = e.Bloque
