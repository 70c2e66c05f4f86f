-- Each distinct hydrology label with the number its trimmed text ends in.
SELECT DISTINCT Hidro, TRY_CAST(NULLIF(regexp_extract(trim(Hidro), '(\d+)$', 1), '') AS BIGINT) AS Sim FROM (
    SELECT Hidro FROM blk_bar UNION ALL SELECT Hidro FROM blk_cen UNION ALL SELECT Hidro FROM blk_lin
    UNION ALL SELECT Hidro FROM blk_ser UNION ALL SELECT Hidro FROM blk_emb
)
