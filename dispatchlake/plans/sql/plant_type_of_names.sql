-- Each distinct trimmed plant name with the text before its first dot.
SELECT DISTINCT trim(CenNom) AS CenNom, split_part(trim(CenNom), '.', 1) AS Type
FROM blk_cen WHERE CenNom IS NOT NULL
