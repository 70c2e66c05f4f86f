-- Mean corrected bus price per month and hydrology rank.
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
), rnk AS (
    SELECT CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE) AS Fecha, Sim, "Index" FROM ordhid
)
SELECT m.Fecha, r."Index", avg(m.CMg) AS CMgMedio, count(*) AS grupos
FROM barsl m JOIN rnk r ON m.Fecha = r.Fecha
  AND TRY_CAST(NULLIF(regexp_extract(m.Hidro, '(\d+)$', 1), '') AS BIGINT) = r.Sim
GROUP BY m.Fecha, r."Index"
