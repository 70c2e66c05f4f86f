WITH prices AS (
  SELECT replace(Hidro, ' ', '') AS Hidro, Bloque, BarNum, max(CMgBar) AS CMg
  FROM blk_bar GROUP BY ALL HAVING max(CMgBar) IS NOT NULL),
levels AS (
  SELECT BarNum, CMg, sum(Duracion) AS d FROM prices JOIN etapas USING (Bloque)
  WHERE Duracion > 0 GROUP BY BarNum, CMg)
SELECT a.BarNum, a.CMg, sum(b.d) FILTER (WHERE b.CMg >= a.CMg) AS horas,
       sum(b.d) FILTER (WHERE b.CMg >= a.CMg) / sum(b.d) AS parte
FROM levels a JOIN levels b USING (BarNum) GROUP BY a.BarNum, a.CMg
