-- Inflow forecast per trimmed hydrology label, reservoir and block, the next one to
-- come included: mean inflow of the three preceding block numbers (identical rows
-- once, rows of a block averaged).
WITH d AS (SELECT DISTINCT * FROM blk_emb WHERE Bloque IS NOT NULL), b AS (
    SELECT trim(Hidro) AS Hidro, EmbNum, Bloque, avg(EmbAflu) AS EmbAflu
    FROM d GROUP BY 1, 2, 3
), n AS (
    FROM b UNION ALL SELECT Hidro, EmbNum, max(Bloque) + 1, NULL FROM b GROUP BY 1, 2
), f AS (
    SELECT *, avg(EmbAflu) OVER w AS pronostico, count(EmbAflu) OVER w AS previos FROM n
    WINDOW w AS (PARTITION BY Hidro, EmbNum ORDER BY Bloque RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT Hidro, EmbNum, Bloque, EmbAflu, pronostico, previos, EmbAflu - pronostico AS error FROM f
