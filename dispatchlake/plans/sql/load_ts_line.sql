-- Hourly line results with shifted times, trimmed names and tariff income as a number.
SELECT Simul, Eta, Blo, CASE WHEN regexp_full_match(substr(trim(Date), 1, 19), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(substr(trim(Date), 1, 19), '%Y-%m-%d %H:%M:%S') END - INTERVAL 4 HOUR AS Date,
       LinNum, trim(LinNom) AS LinNom, BarA, BarB, LinFlu, LinPer, LinPer2,
       TRY_CAST(trim(LinIT_UM) AS DOUBLE) AS LinIT_UM, FMax
FROM ts_lin
