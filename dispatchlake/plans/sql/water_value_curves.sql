WITH cal AS (
  SELECT Bloque, CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE) AS Fecha FROM etapas),
states AS (
  SELECT replace(Hidro, ' ', '') AS Hidro, EmbNum, Bloque, max(EmbVfin) AS x, max(EmbPSom) AS y
  FROM blk_emb GROUP BY ALL),
points AS (
  SELECT EmbNum, Fecha, x, count(*) AS n, sum(y) AS total
  FROM states JOIN cal USING (Bloque)
  WHERE x IS NOT NULL AND y IS NOT NULL AND Fecha IS NOT NULL AND EmbNum IS NOT NULL GROUP BY ALL),
sums AS (
  SELECT *, sum(n) OVER w AS ns, sum(total) OVER w AS totals
  FROM points WINDOW w AS (PARTITION BY EmbNum, Fecha ORDER BY x)),
-- Mean value from one volume to another; the curve is the least over starts of the highest over ends.
runs AS (
  SELECT EmbNum, Fecha, a.x AS low, b.x AS high,
         (b.totals - a.totals + a.total) / (b.ns - a.ns + a.n) AS mean
  FROM sums a JOIN sums b USING (EmbNum, Fecha) WHERE a.x <= b.x),
tops AS (
  SELECT *, max(mean) OVER (PARTITION BY EmbNum, Fecha, low ORDER BY high DESC) AS top FROM runs),
curves AS (SELECT EmbNum, Fecha, high AS x, min(top) AS Valor FROM tops GROUP BY ALL)
SELECT EmbNum, Fecha, x AS Volumen, Valor, n AS puntos FROM points JOIN curves USING (EmbNum, Fecha, x)
