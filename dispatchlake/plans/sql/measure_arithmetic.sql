-- Price times hours and demand energy over hours for each calendar-matched bus row.
SELECT b.Hidro, b.Bloque, b.BarNum, e.Duracion, b.CMgBar * e.Duracion AS cruce,
       b.DemBarE / NULLIF(e.Duracion, 0) AS potencia
FROM blk_bar b JOIN etapas e ON b.Bloque = e.Bloque
