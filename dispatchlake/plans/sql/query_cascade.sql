-- Cascade element, simulation, hour and turbined flow of simulations 1 and 2.
SELECT trim(SerNom) AS SerNom, Simul, Blo, SerQGen FROM ts_ser WHERE Simul IN (1, 2)
