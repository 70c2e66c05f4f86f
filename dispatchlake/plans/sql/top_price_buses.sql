-- The three buses with the highest hour-weighted price per hydrology number and month.
WITH rows AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(trim(b.Hidro), '(\d+)$', 1), '') AS BIGINT) AS Sim,
           CAST(try_strptime(trim(e.Fecha), '%d/%m/%Y') AS DATE) AS Fecha,
           lower(trim(b.BarNom)) AS BarNom, b.CMgBar, e.Duracion
    FROM blk_bar b JOIN etapas e ON b.Bloque = e.Bloque
), prices AS (
    SELECT Sim, Fecha, BarNom, sum(CMgBar * Duracion) / NULLIF(sum(Duracion), 0) AS CMg
    FROM rows WHERE Sim IS NOT NULL AND CMgBar IS NOT NULL
    GROUP BY Sim, Fecha, BarNom
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Sim, Fecha ORDER BY CMg DESC NULLS LAST, BarNom ASC) AS rk
    FROM prices
)
SELECT Sim, Fecha, CAST(rk AS INTEGER) AS rank, BarNom, CMg FROM ranked WHERE rk <= 3
