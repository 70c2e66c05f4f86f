-- Plant name, simulation, day, power and capacity of stored plant results of simulations 1 and 2.
SELECT trim(CenNom) AS CenNom, Simul, Eta, CenPgen, PotMax FROM ts_cen WHERE Simul IN (1, 2)
