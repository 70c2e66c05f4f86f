-- Rows held per timestamp-family table after one load.
SELECT 'bar' AS "table", count(*) AS "rows" FROM ts_bar
UNION ALL SELECT 'cen', count(*) FROM ts_cen
UNION ALL SELECT 'emb', count(*) FROM ts_emb
