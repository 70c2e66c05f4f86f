-- Line name, simulation, hour and flow of simulations 1 and 2.
SELECT trim(LinNom) AS LinNom, Simul, Blo, LinFlu FROM ts_lin WHERE Simul IN (1, 2)
