-- Hourly cascade results with shifted times and trimmed text.
SELECT Simul, Eta, Blo, CASE WHEN regexp_full_match(substr(trim(Date), 1, 19), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(substr(trim(Date), 1, 19), '%Y-%m-%d %H:%M:%S') END - INTERVAL 4 HOUR AS Date,
       SerNum, trim(SerNom) AS SerNom, trim(SerTip) AS SerTip, SerBar, SerQGen, SerQVer, SerPSom, SerPGen
FROM ts_ser
