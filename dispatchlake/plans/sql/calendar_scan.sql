-- Block calendar: typed block id, trimmed name, parsed day-first date, provenance.
SELECT Bloque AS BloqueE, trim(Nombre) AS Nombre, TipoEta, TipoBlo, Anno, Mes, Duracion, FactEner,
       PctjMes, CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE) AS Fecha, Categoria,
       'analyst' AS "User", DATE '2024-01-01' AS DateStudy, 'base' AS NameStudy
FROM etapas
