-- Daily mean and greatest price and hour count per simulation and bus.
WITH r AS (
    SELECT Simul, BarNum, CMgBar,
           CASE WHEN regexp_full_match(substr(trim(Date), 1, 19), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(substr(trim(Date), 1, 19), '%Y-%m-%d %H:%M:%S') END
             - INTERVAL 4 HOUR AS Date
    FROM ts_bar
)
SELECT Simul, BarNum, CAST(Date AS DATE) AS day, avg(CMgBar) AS CMgMedio, max(CMgBar) AS CMgMax,
       count(*) AS horas
FROM r WHERE Date IS NOT NULL GROUP BY Simul, BarNum, CAST(Date AS DATE)
