-- Hydrology ranks with day-first dates parsed.
SELECT CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE) AS Fecha, Sim, "Index" FROM ordhid
