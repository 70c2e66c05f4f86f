-- Rows and simulation partitions of the stored timestamp-family tables after each of two loads.
WITH held AS (
  SELECT 'bar' AS t, count(*) AS n, count(DISTINCT Simul) AS p FROM ts_bar
  UNION ALL SELECT 'cen', count(*), count(DISTINCT Simul) FROM ts_cen
  UNION ALL SELECT 'lin', count(*), count(DISTINCT Simul) FROM ts_lin
  UNION ALL SELECT 'ser', count(*), count(DISTINCT Simul) FROM ts_ser
  UNION ALL SELECT 'emb', count(*), count(DISTINCT Simul) FROM ts_emb)
SELECT t AS "table", mode, n * loads AS "rows", p AS partitions
FROM held CROSS JOIN (VALUES ('new', 1), ('append', 2)) AS m(mode, loads)
