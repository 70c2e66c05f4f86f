-- Each distinct plant name with leading and trailing spaces removed.
SELECT DISTINCT CenNom AS raw, trim(CenNom) AS trimmed FROM blk_cen WHERE CenNom IS NOT NULL
