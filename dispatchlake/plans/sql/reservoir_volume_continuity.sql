-- Blocks whose reservoir start volume differs from the previous block's end volume.
WITH d AS (SELECT DISTINCT * FROM blk_emb), r AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(trim(Hidro), '(\d+)$', 1), '') AS BIGINT) AS Sim,
           EmbNum, Bloque, EmbVini, EmbVfin FROM d
)
SELECT n.Sim, n.EmbNum, n.Bloque, p.EmbVfin AS VfinPrevio, n.EmbVini AS Vini,
       n.EmbVini - p.EmbVfin AS gap
FROM r n JOIN r p ON n.Sim = p.Sim AND n.EmbNum = p.EmbNum AND n.Bloque = p.Bloque + 1
WHERE p.EmbVfin IS NOT NULL AND n.EmbVini IS NOT NULL AND abs(n.EmbVini - p.EmbVfin) > 0.001
