-- Loaded timestamp bus results as stored in a catalog table and read by name.
SELECT Simul, Eta, Blo,
       CASE WHEN regexp_full_match(substr(trim(Date), 1, 19), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(substr(trim(Date), 1, 19), '%Y-%m-%d %H:%M:%S') END
         - INTERVAL 4 HOUR AS Date,
       BarNum,
       trim(BarNom) AS BarNom,
       CMgBar,
       DemBar,
       PerBar
FROM ts_bar
