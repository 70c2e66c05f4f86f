WITH lin AS (
  SELECT Simul, Eta, Blo, LinNum, BarA, BarB, avg(DISTINCT LinFlu) AS f, avg(DISTINCT FMax) AS m,
         avg(DISTINCT TRY_CAST(trim(LinIT_UM) AS DOUBLE)) AS t
  FROM ts_lin GROUP BY ALL),
bus AS (SELECT Simul, Eta, Blo, BarNum, avg(DISTINCT CMgBar) AS p FROM ts_bar GROUP BY ALL)
SELECT l.Simul, LinNum, BarA, BarB, count(*) AS horas,
       count(*) FILTER (WHERE abs(f) >= m) AS horas_limite,
       sum(f * (b.p - a.p)) AS Renta, sum(t) AS Tarifa
FROM lin l
LEFT JOIN bus a ON a.Simul = l.Simul AND a.Eta = l.Eta AND a.Blo = l.Blo AND a.BarNum = l.BarA
LEFT JOIN bus b ON b.Simul = l.Simul AND b.Eta = l.Eta AND b.Blo = l.Blo AND b.BarNum = l.BarB
GROUP BY l.Simul, LinNum, BarA, BarB
