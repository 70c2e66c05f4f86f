-- Least-squares line of bus price against demand power per cleaned bus name.
WITH r AS (
    SELECT lower(trim(BarNom)) AS BarNom, CMgBar, DemBarP FROM blk_bar
    WHERE BarNom IS NOT NULL AND CMgBar IS NOT NULL AND DemBarP IS NOT NULL
)
SELECT BarNom, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(DemBarP) > 0 THEN regr_intercept(CMgBar, DemBarP) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(DemBarP) > 0 THEN regr_slope(CMgBar, DemBarP) END AS slope
FROM r GROUP BY BarNom
