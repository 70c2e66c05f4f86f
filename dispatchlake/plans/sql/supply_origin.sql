WITH RECURSIVE cal AS (
  SELECT Bloque, CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE) AS Fecha FROM etapas),
gen AS (
  SELECT replace(Hidro, ' ', '') AS Hidro, Bloque, CenNum, CenBar AS bus, trim(CenTip) AS CenTip,
         avg(DISTINCT CenInyE) AS e
  FROM blk_cen GROUP BY ALL HAVING e > 0 AND bus IS NOT NULL),
lin AS (
  SELECT replace(Hidro, ' ', '') AS Hidro, Bloque, LinNum, BarA, BarB, avg(DISTINCT LinFluE) AS e
  FROM blk_lin GROUP BY ALL HAVING e <> 0),
flows AS (
  SELECT Hidro, Bloque, if(e > 0, BarA, BarB) AS source, if(e > 0, BarB, BarA) AS bus, sum(abs(e)) AS e
  FROM lin GROUP BY ALL HAVING bus IS NOT NULL),
received AS (
  SELECT Hidro, Bloque, bus, sum(e) AS paso
  FROM (SELECT Hidro, Bloque, bus, e FROM gen UNION ALL SELECT Hidro, Bloque, bus, e FROM flows) GROUP BY ALL),
portions AS (
  SELECT Hidro, Bloque, source, bus, e / paso AS portion FROM flows JOIN received USING (Hidro, Bloque, bus)),
-- Shares after each further line that the energy has passed.
steps AS (
  SELECT 0 AS step, Hidro, Bloque, bus, CenTip, sum(e) / any_value(paso) AS share
  FROM gen JOIN received USING (Hidro, Bloque, bus) WHERE CenTip IS NOT NULL GROUP BY Hidro, Bloque, bus, CenTip
  UNION ALL
  SELECT step + 1, s.Hidro, s.Bloque, p.bus, CenTip, sum(share * portion)
  FROM steps s JOIN portions p ON s.Hidro = p.Hidro AND s.Bloque = p.Bloque AND s.bus = p.source
  GROUP BY step, s.Hidro, s.Bloque, p.bus, CenTip HAVING sum(share * portion) > 1e-15),
shares AS (SELECT Hidro, Bloque, bus, CenTip, sum(share) AS share FROM steps GROUP BY ALL),
kinds AS (SELECT DISTINCT trim(CenTip) AS CenTip FROM blk_cen WHERE CenTip IS NOT NULL)
SELECT Hidro, Fecha, bus AS BarNum, CenTip, sum(paso * coalesce(share, 0)) AS Energia, sum(paso) AS Paso
FROM received CROSS JOIN kinds LEFT JOIN shares USING (Hidro, Bloque, bus, CenTip) JOIN cal USING (Bloque)
WHERE Fecha IS NOT NULL GROUP BY Hidro, Fecha, bus, CenTip
