-- Spread of each bus's corrected price across hydrologies per month and category.
WITH bus AS (
    SELECT trim(Hidro) AS Hidro, Bloque, lower(trim(BarNom)) AS BarNom, CMgBar FROM blk_bar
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
)
SELECT Fecha, Categoria, BarNom, min(CMg) AS CMgMin, max(CMg) AS CMgMax, avg(CMg) AS CMgMedio,
       count(DISTINCT CASE WHEN CMg IS NOT NULL THEN Hidro END) AS hidrologias
FROM barsl GROUP BY Fecha, Categoria, BarNom
