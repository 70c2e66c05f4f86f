-- Block-family cascade results; the bus name is trimmed and keeps its case.
SELECT Hidro, Bloque, TipoEtapa, SerNum, trim(SerNom) AS SerNom, SerBar, trim(BarNom) AS BarNom,
       SerQGen, SerQVer, SerPSom, SerPSom2, SerPGen, SerAflu,
       'analyst' AS "User", DATE '2024-01-01' AS DateStudy, 'base' AS NameStudy
FROM blk_ser
