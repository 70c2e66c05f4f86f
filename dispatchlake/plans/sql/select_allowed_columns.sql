-- End volume, reservoir and simulation of every reservoir row.
SELECT EmbVfin, EmbNum, Simul FROM ts_emb
