-- Energy over capacity of the same hours per simulation and plant.
SELECT Simul, CenNum, sum(CenPgen) AS energia, sum(PotMax) AS capacidad,
       sum(CenPgen) / NULLIF(sum(PotMax), 0) AS factor
FROM ts_cen WHERE CenPgen IS NOT NULL AND PotMax IS NOT NULL
GROUP BY Simul, CenNum
