-- Each distinct hydrology label with its second single-space-separated piece as a number.
SELECT DISTINCT Hidro, TRY_CAST(string_split(Hidro, ' ')[2] AS BIGINT) AS Sim FROM (
    SELECT Hidro FROM blk_bar UNION ALL SELECT Hidro FROM blk_cen UNION ALL SELECT Hidro FROM blk_lin
    UNION ALL SELECT Hidro FROM blk_ser UNION ALL SELECT Hidro FROM blk_emb
)
