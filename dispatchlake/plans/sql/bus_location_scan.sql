-- Bus coordinates with joinable names.
SELECT Numero, lower(trim(Nombre)) AS Nombre, Longitud, Latitud FROM barras
