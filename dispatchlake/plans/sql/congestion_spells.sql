WITH lin AS (
  SELECT Simul, 24 * (Eta - 1) + Blo AS h, LinNum, BarA, BarB
  FROM ts_lin GROUP BY ALL HAVING abs(avg(DISTINCT LinFlu)) >= avg(DISTINCT FMax)),
starts AS (
  SELECT * FROM lin l WHERE NOT EXISTS (
    SELECT 1 FROM lin p WHERE p.Simul = l.Simul AND p.LinNum = l.LinNum AND p.BarA = l.BarA
      AND p.BarB = l.BarB AND p.h = l.h - 1)),
ends AS (
  SELECT * FROM lin l WHERE NOT EXISTS (
    SELECT 1 FROM lin p WHERE p.Simul = l.Simul AND p.LinNum = l.LinNum AND p.BarA = l.BarA
      AND p.BarB = l.BarB AND p.h = l.h + 1))
SELECT s.Simul, s.LinNum, s.BarA, s.BarB, s.h AS inicio, min(e.h) AS fin, min(e.h) - s.h + 1 AS horas
FROM starts s JOIN ends e ON e.Simul = s.Simul AND e.LinNum = s.LinNum AND e.BarA = s.BarA
  AND e.BarB = s.BarB AND e.h >= s.h
GROUP BY s.Simul, s.LinNum, s.BarA, s.BarB, s.h
