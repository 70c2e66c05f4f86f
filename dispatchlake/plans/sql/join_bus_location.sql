-- Bus results with coordinates by cleaned bus name; buses without a match drop out.
SELECT b.Hidro, b.Bloque, b.BarNum, lower(trim(b.BarNom)) AS BarNom, b.CMgBar, l.Longitud, l.Latitud
FROM blk_bar b JOIN barras l ON lower(trim(b.BarNom)) = lower(trim(l.Nombre))
