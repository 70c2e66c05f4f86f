-- System demand, mean price and row count per simulation and shifted hour.
WITH r AS (
    SELECT Simul, CMgBar, DemBar,
           CASE WHEN regexp_full_match(substr(trim(Date), 1, 19), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(substr(trim(Date), 1, 19), '%Y-%m-%d %H:%M:%S') END
             - INTERVAL 4 HOUR AS Date
    FROM ts_bar
)
SELECT Simul, Date, sum(DemBar) AS Demanda, avg(CMgBar) AS CMgMedio, count(*) AS barras
FROM r WHERE Date IS NOT NULL GROUP BY Simul, Date
