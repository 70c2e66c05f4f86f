WITH flows AS (
  SELECT replace(Hidro, ' ', '') AS h, EmbNum, Bloque, avg(DISTINCT EmbAflu) AS q
  FROM blk_emb GROUP BY ALL),
months AS (
  SELECT h, try_strptime(trim(Fecha), '%d/%m/%Y') AS m, coalesce(sum(q * Duracion), 0) AS v
  FROM flows JOIN etapas USING (Bloque)
  WHERE try_strptime(trim(Fecha), '%d/%m/%Y') IS NOT NULL GROUP BY ALL),
cells AS (
  SELECT h, m, coalesce(v, 0) AS v FROM (SELECT DISTINCT h FROM months)
  CROSS JOIN (SELECT DISTINCT m FROM months) LEFT JOIN months USING (h, m)),
d AS (
  SELECT a.h AS c, b.h AS h, sum(abs(a.v - b.v)) AS d
  FROM cells a JOIN cells b USING (m) GROUP BY a.h, b.h),
one AS (SELECT c, sum(d) AS t FROM d GROUP BY c ORDER BY round(t, 4), c LIMIT 1),
near1 AS (SELECT h, d AS n FROM d JOIN one USING (c)),
two AS (
  SELECT c, sum(least(d, n)) AS t FROM d JOIN near1 USING (h)
  WHERE c NOT IN (SELECT c FROM one) GROUP BY c ORDER BY round(t, 4), c LIMIT 1),
near2 AS (SELECT h, least(d, n) AS n FROM d JOIN two USING (c) JOIN near1 USING (h)),
three AS (
  SELECT c, sum(least(d, n)) AS t FROM d JOIN near2 USING (h)
  WHERE c NOT IN (SELECT c FROM one UNION ALL SELECT c FROM two)
  GROUP BY c ORDER BY round(t, 4), c LIMIT 1),
chosen AS (
  SELECT 1 AS orden, * FROM one UNION ALL SELECT 2, * FROM two UNION ALL SELECT 3, * FROM three),
nearest AS (
  SELECT h, arg_min(orden, (round(d, 4), orden)) AS orden FROM d JOIN chosen USING (c) GROUP BY h)
SELECT orden, c AS Hidro, t AS distancia, count(h) AS peso
FROM chosen LEFT JOIN nearest USING (orden) GROUP BY ALL
