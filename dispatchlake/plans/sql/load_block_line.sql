-- Block-family line results with tariff income text read as numbers.
SELECT Hidro, Bloque, TipoEtapa, LinNum, trim(LinNom) AS LinNom, BarA, BarB, LinFluP, LinFluE,
       LinPerP, LinPerE, LinPer2P, LinPer2E,
       CASE WHEN regexp_full_match(trim(LinITP), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(trim(LinITP) AS DOUBLE) END AS LinITP,
       CASE WHEN regexp_full_match(trim(LinITE), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(trim(LinITE) AS DOUBLE) END AS LinITE,
       'analyst' AS "User", DATE '2024-01-01' AS DateStudy, 'base' AS NameStudy
FROM blk_lin
