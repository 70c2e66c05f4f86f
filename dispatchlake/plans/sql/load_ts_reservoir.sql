-- Timestamp-family reservoir results: shifted timestamps and trimmed text.
SELECT Simul, Eta, Blo,
       CASE WHEN regexp_full_match(substr(trim(Date), 1, 19), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(substr(trim(Date), 1, 19), '%Y-%m-%d %H:%M:%S') END
         - INTERVAL 4 HOUR AS Date,
       EmbNum,
       trim(EmbNom) AS EmbNom,
       EmbFac,
       EmbVini,
       EmbVfin,
       EmbQgen,
       EmbQver,
       EmbQdef,
       EmbPsom
FROM ts_emb
