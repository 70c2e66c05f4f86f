-- Calendar year of each block's date beside the calendar's hydrological year.
SELECT Bloque AS BloqueE, CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE) AS Fecha, Anno,
       CAST(year(CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE)) AS INTEGER) AS Anio
FROM etapas
