-- Rows per warehouse table and study after loading the tables as 'base' and
-- appending them again as 'alt': each study holds one load's rows.
WITH bar AS (
    SELECT b.Hidro, b.Bloque, lower(trim(b.BarNom)) AS BarNom, b.CMgBar
    FROM blk_bar b JOIN barras l ON lower(trim(b.BarNom)) = lower(trim(l.Nombre))
), cen AS (
    SELECT c.Hidro, c.Bloque, trim(c.CenNom) AS CenNom, lower(trim(c.BarNom)) AS BarNom, c.CenEgen
    FROM blk_cen c LEFT JOIN empresas o ON trim(c.CenNom) = o.Central
), cal AS (
    SELECT Bloque AS BloqueE, Duracion, Categoria,
           CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE) AS Fecha
    FROM etapas
), barsl AS (
    SELECT c.Fecha, c.Categoria, c.Duracion, b.Hidro, b.BarNom
    FROM bar b JOIN cal c ON b.Bloque = c.BloqueE
    GROUP BY c.Fecha, c.Categoria, c.Duracion, b.Hidro, b.BarNom
), censl AS (
    SELECT c.Fecha, p.Hidro, c.Categoria, p.CenNom, p.BarNom
    FROM cen p JOIN cal c ON p.Bloque = c.BloqueE
    GROUP BY c.Fecha, p.Hidro, c.Categoria, c.Duracion, p.CenNom, p.BarNom, p.CenEgen
), barcen AS (
    SELECT p.Fecha, p.Hidro
    FROM censl p JOIN barsl b ON p.BarNom = b.BarNom AND p.Fecha = b.Fecha
                            AND p.Categoria = b.Categoria AND p.Hidro = b.Hidro
    LEFT JOIN (SELECT CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE) AS Fecha, Sim FROM ordhid) r
      ON p.Fecha = r.Fecha AND TRY_CAST(string_split(p.Hidro, ' ')[2] AS BIGINT) = r.Sim
), counts("table", "rows") AS (
    SELECT 'bar', count(*) FROM bar UNION ALL SELECT 'cen', count(*) FROM cen
    UNION ALL SELECT 'lin', count(*) FROM blk_lin UNION ALL SELECT 'ser', count(*) FROM blk_ser
    UNION ALL SELECT 'emb', count(*) FROM blk_emb UNION ALL SELECT 'eta', count(*) FROM etapas
    UNION ALL SELECT 'barsl', count(*) FROM barsl UNION ALL SELECT 'censl', count(*) FROM censl
    UNION ALL SELECT 'barcen', count(*) FROM barcen
)
SELECT c."table", s.NameStudy, c."rows" FROM counts c CROSS JOIN (VALUES ('base'), ('alt')) s(NameStudy)
