-- Block-family reservoir results with the raw factor text read as a number.
SELECT Hidro, Bloque, TipoEtapa, EmbNum, trim(EmbNom) AS EmbNom,
       CASE WHEN regexp_full_match(trim(EmbFac), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(trim(EmbFac) AS DOUBLE) END AS EmbFac,
       EmbVini, EmbVfin, EmbQgen, EmbQver, EmbQdef, EmbPSom, EmbPSom2, EmbAflu,
       'analyst' AS "User", DATE '2024-01-01' AS DateStudy, 'base' AS NameStudy
FROM blk_emb
