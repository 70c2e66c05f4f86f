-- Bus name, simulation, hour and price of stored bus results of simulations 1 and 2.
SELECT trim(BarNom) AS BarNom, Simul, Blo, CMgBar FROM ts_bar WHERE Simul IN (1, 2)
