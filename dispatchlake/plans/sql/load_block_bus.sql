-- Block-family bus results with coordinates and provenance.
SELECT b.Hidro, b.Bloque, b.TipoEtapa, lower(trim(b.BarNom)) AS BarNom, b.BarNum, b.CMgBar,
       b.DemBarP, b.DemBarE, b.PerBarP, b.PerBarE, b.BarRetP, b.BarRetE, l.Longitud, l.Latitud,
       'analyst' AS "User", DATE '2024-01-01' AS DateStudy, 'base' AS NameStudy
FROM blk_bar b JOIN barras l ON lower(trim(b.BarNom)) = lower(trim(l.Nombre))
