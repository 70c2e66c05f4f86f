WITH cal AS (
  SELECT Bloque, CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE) AS Fecha FROM etapas),
gen AS (
  SELECT replace(Hidro, ' ', '') AS Hidro, Bloque, CenNum, CenBar AS BarNum, avg(DISTINCT CenInyE) AS e
  FROM blk_cen GROUP BY ALL),
lin AS (
  SELECT replace(Hidro, ' ', '') AS Hidro, Bloque, LinNum, BarA, BarB, avg(DISTINCT LinFluE) AS e
  FROM blk_lin GROUP BY ALL),
bus AS (
  SELECT replace(Hidro, ' ', '') AS Hidro, Bloque, BarNum, avg(DISTINCT BarRetE) AS e
  FROM blk_bar GROUP BY ALL),
books AS (
  SELECT Hidro, Bloque, BarNum, e AS i, 0 AS f, 0 AS r FROM gen
  UNION ALL SELECT Hidro, Bloque, BarB, 0, e, 0 FROM lin
  UNION ALL SELECT Hidro, Bloque, BarA, 0, -e, 0 FROM lin
  UNION ALL SELECT Hidro, Bloque, BarNum, 0, 0, e FROM bus)
SELECT Hidro, Fecha, BarNum, coalesce(sum(i), 0) AS Inyeccion, coalesce(sum(f), 0) AS FlujoNeto,
       coalesce(sum(r), 0) AS Retiro,
       coalesce(sum(i), 0) + coalesce(sum(f), 0) - coalesce(sum(r), 0) AS Descuadre
FROM books JOIN cal USING (Bloque) WHERE Fecha IS NOT NULL GROUP BY Hidro, Fecha, BarNum
