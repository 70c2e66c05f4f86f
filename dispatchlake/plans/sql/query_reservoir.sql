-- Reservoir name, simulation and volumes of stored reservoir results of simulations 1 and 2.
SELECT trim(EmbNom) AS EmbNom, Simul, EmbVini, EmbVfin FROM ts_emb WHERE Simul IN (1, 2)
