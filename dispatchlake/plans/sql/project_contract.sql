-- Reservoir rows projected to a declared, renamed column list.
SELECT Hidro, Bloque, EmbNum, EmbNom, EmbVini AS VolumenInicial, EmbVfin AS VolumenFinal FROM blk_emb
