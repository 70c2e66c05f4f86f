WITH gen AS (
  SELECT replace(Hidro, ' ', '') AS Hidro, Bloque, trim(CenNom) AS CenNom, CenBar, avg(DISTINCT CenInyE) AS e
  FROM blk_cen GROUP BY ALL),
bus AS (
  SELECT replace(Hidro, ' ', '') AS Hidro, Bloque, BarNum, avg(DISTINCT CMgBar) AS p
  FROM blk_bar GROUP BY ALL),
income AS (
  SELECT g.Hidro, year(try_strptime(trim(Fecha), '%d/%m/%Y')) AS Anio, CenNom, e * p AS i
  FROM gen g JOIN bus b ON b.Hidro = g.Hidro AND b.Bloque = g.Bloque AND b.BarNum = g.CenBar
  JOIN etapas t ON t.Bloque = g.Bloque
  WHERE try_strptime(trim(Fecha), '%d/%m/%Y') IS NOT NULL),
yearly AS (
  SELECT Empresa, Anio, Hidro,
         sum(i * CASE WHEN o.Central IS NULL THEN 1 ELSE Participacion / 100 END) AS i
  FROM income LEFT JOIN empresas o ON trim(o.Central) = CenNom
  GROUP BY Empresa, Anio, Hidro),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Empresa, Anio ORDER BY i, Hidro) AS r,
         count(*) OVER (PARTITION BY Empresa, Anio) AS n
  FROM yearly WHERE i IS NOT NULL)
SELECT Empresa, Anio::INT AS Anio, count(*) AS hidrologias, avg(i) AS IngresoMedio,
       avg(i) FILTER (WHERE r <= ceil(n / 20)) AS IngresoPeor
FROM ranked GROUP BY Empresa, Anio
