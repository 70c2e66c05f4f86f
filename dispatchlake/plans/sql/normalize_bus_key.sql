-- Each distinct raw bus name with its trimmed, lower-cased join key.
SELECT DISTINCT raw, lower(trim(raw)) AS buskey FROM (
    SELECT BarNom AS raw FROM blk_bar UNION ALL SELECT BarNom FROM blk_cen
    UNION ALL SELECT BarNom FROM blk_ser UNION ALL SELECT Nombre FROM barras
) WHERE raw IS NOT NULL
