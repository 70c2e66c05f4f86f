-- Rows failing each basic check of a block study, per table (zero included).
WITH num AS (SELECT '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS p),
checks(tbl, chk) AS (VALUES
  ('blk_bar','block_not_in_calendar'), ('blk_bar','label_without_number'), ('blk_bar','bus_without_location'), ('blk_bar','repeated_row'),
  ('blk_cen','block_not_in_calendar'), ('blk_cen','label_without_number'), ('blk_cen','plant_without_owner'), ('blk_cen','repeated_row'),
  ('blk_lin','bad_number'), ('blk_lin','block_not_in_calendar'), ('blk_lin','label_without_number'), ('blk_lin','repeated_row'),
  ('blk_ser','block_not_in_calendar'), ('blk_ser','label_without_number'), ('blk_ser','repeated_row'),
  ('blk_emb','bad_number'), ('blk_emb','block_not_in_calendar'), ('blk_emb','label_without_number'), ('blk_emb','repeated_row'),
  ('etapas','bad_date'), ('etapas','repeated_row'), ('barras','repeated_row'), ('empresas','repeated_row'),
  ('ordhid','bad_date'), ('ordhid','repeated_row')
), fails(tbl, chk, n) AS (
  SELECT 'blk_lin', 'bad_number', count(*) FROM blk_lin, num
   WHERE (LinITP IS NOT NULL AND NOT coalesce(regexp_full_match(trim(LinITP), num.p), false))
      OR (LinITE IS NOT NULL AND NOT coalesce(regexp_full_match(trim(LinITE), num.p), false))
  UNION ALL SELECT 'blk_emb', 'bad_number', count(*) FROM blk_emb, num
   WHERE EmbFac IS NOT NULL AND NOT coalesce(regexp_full_match(trim(EmbFac), num.p), false)
  UNION ALL SELECT 'blk_bar', 'block_not_in_calendar', count(*) FROM blk_bar WHERE Bloque NOT IN (SELECT Bloque FROM etapas WHERE Bloque IS NOT NULL) OR Bloque IS NULL
  UNION ALL SELECT 'blk_cen', 'block_not_in_calendar', count(*) FROM blk_cen WHERE Bloque NOT IN (SELECT Bloque FROM etapas WHERE Bloque IS NOT NULL) OR Bloque IS NULL
  UNION ALL SELECT 'blk_lin', 'block_not_in_calendar', count(*) FROM blk_lin WHERE Bloque NOT IN (SELECT Bloque FROM etapas WHERE Bloque IS NOT NULL) OR Bloque IS NULL
  UNION ALL SELECT 'blk_ser', 'block_not_in_calendar', count(*) FROM blk_ser WHERE Bloque NOT IN (SELECT Bloque FROM etapas WHERE Bloque IS NOT NULL) OR Bloque IS NULL
  UNION ALL SELECT 'blk_emb', 'block_not_in_calendar', count(*) FROM blk_emb WHERE Bloque NOT IN (SELECT Bloque FROM etapas WHERE Bloque IS NOT NULL) OR Bloque IS NULL
  UNION ALL SELECT 'blk_bar', 'label_without_number', count(*) FROM blk_bar WHERE NULLIF(regexp_extract(trim(Hidro), '(\d+)$', 1), '') IS NULL
  UNION ALL SELECT 'blk_cen', 'label_without_number', count(*) FROM blk_cen WHERE NULLIF(regexp_extract(trim(Hidro), '(\d+)$', 1), '') IS NULL
  UNION ALL SELECT 'blk_lin', 'label_without_number', count(*) FROM blk_lin WHERE NULLIF(regexp_extract(trim(Hidro), '(\d+)$', 1), '') IS NULL
  UNION ALL SELECT 'blk_ser', 'label_without_number', count(*) FROM blk_ser WHERE NULLIF(regexp_extract(trim(Hidro), '(\d+)$', 1), '') IS NULL
  UNION ALL SELECT 'blk_emb', 'label_without_number', count(*) FROM blk_emb WHERE NULLIF(regexp_extract(trim(Hidro), '(\d+)$', 1), '') IS NULL
  UNION ALL SELECT 'blk_bar', 'bus_without_location', count(*) FROM blk_bar
   WHERE BarNom IS NULL OR lower(trim(BarNom)) NOT IN (SELECT lower(trim(Nombre)) FROM barras WHERE Nombre IS NOT NULL)
  UNION ALL SELECT 'blk_cen', 'plant_without_owner', count(*) FROM blk_cen
   WHERE CenNom IS NULL OR trim(CenNom) NOT IN (SELECT trim(Central) FROM empresas WHERE Central IS NOT NULL)
  UNION ALL SELECT 'etapas', 'bad_date', count(*) FROM etapas WHERE try_strptime(trim(Fecha), '%d/%m/%Y') IS NULL
  UNION ALL SELECT 'ordhid', 'bad_date', count(*) FROM ordhid WHERE try_strptime(trim(Fecha), '%d/%m/%Y') IS NULL
  UNION ALL SELECT 'blk_bar', 'repeated_row', (SELECT count(*) FROM blk_bar) - (SELECT count(*) FROM (SELECT DISTINCT * FROM blk_bar))
  UNION ALL SELECT 'blk_cen', 'repeated_row', (SELECT count(*) FROM blk_cen) - (SELECT count(*) FROM (SELECT DISTINCT * FROM blk_cen))
  UNION ALL SELECT 'blk_lin', 'repeated_row', (SELECT count(*) FROM blk_lin) - (SELECT count(*) FROM (SELECT DISTINCT * FROM blk_lin))
  UNION ALL SELECT 'blk_ser', 'repeated_row', (SELECT count(*) FROM blk_ser) - (SELECT count(*) FROM (SELECT DISTINCT * FROM blk_ser))
  UNION ALL SELECT 'blk_emb', 'repeated_row', (SELECT count(*) FROM blk_emb) - (SELECT count(*) FROM (SELECT DISTINCT * FROM blk_emb))
  UNION ALL SELECT 'etapas', 'repeated_row', (SELECT count(*) FROM etapas) - (SELECT count(*) FROM (SELECT DISTINCT * FROM etapas))
  UNION ALL SELECT 'barras', 'repeated_row', (SELECT count(*) FROM barras) - (SELECT count(*) FROM (SELECT DISTINCT * FROM barras))
  UNION ALL SELECT 'empresas', 'repeated_row', (SELECT count(*) FROM empresas) - (SELECT count(*) FROM (SELECT DISTINCT * FROM empresas))
  UNION ALL SELECT 'ordhid', 'repeated_row', (SELECT count(*) FROM ordhid) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ordhid))
)
SELECT c.tbl AS "table", c.chk AS "check", CAST(coalesce(f.n, 0) AS BIGINT) AS "rows"
FROM checks c LEFT JOIN fails f ON c.tbl = f.tbl AND c.chk = f.chk
