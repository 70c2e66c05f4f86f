-- Cleaned timestamp plant rows of simulations 1 and 2.
SELECT Simul, Eta, Blo,
       CASE WHEN regexp_full_match(substr(trim(Date), 1, 19), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(substr(trim(Date), 1, 19), '%Y-%m-%d %H:%M:%S') END
         - INTERVAL 4 HOUR AS Date,
       CenNum,
       trim(CenNom) AS CenNom,
       trim(CenTip) AS CenTip,
       CenBar,
       trim(BarNom) AS BarNom,
       trim(Tecnologia) AS Tecnologia,
       CenQgen,
       CenPgen,
       PotMax
FROM ts_cen WHERE Simul IN (1, 2)
