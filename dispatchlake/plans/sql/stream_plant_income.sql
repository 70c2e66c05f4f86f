SELECT DISTINCT c.Simul, c.Eta, c.Blo, CenNum, BarNum, CenPgen, CMgBar, CenPgen * CMgBar AS Ingreso
FROM ts_cen c JOIN ts_bar b
  ON b.Simul = c.Simul AND b.Eta = c.Eta AND b.Blo = c.Blo AND b.BarNum = c.CenBar
