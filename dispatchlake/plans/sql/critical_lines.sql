WITH RECURSIVE lines AS (
  SELECT DISTINCT LinNum, least(BarA, BarB) AS a, greatest(BarA, BarB) AS b FROM blk_lin WHERE BarA <> BarB),
-- buses reached from either end of a line without using it
reached(n, a, b, root, bus) AS (
  SELECT LinNum, a, b, a, a FROM lines
  UNION SELECT LinNum, a, b, b, b FROM lines
  UNION
  SELECT r.n, r.a, r.b, r.root, CASE WHEN l.a = r.bus THEN l.b ELSE l.a END
  FROM reached r JOIN lines l ON r.bus IN (l.a, l.b) AND (l.LinNum, l.a, l.b) <> (r.n, r.a, r.b))
SELECT n AS LinNum, a AS BarA, b AS BarB, count(*) FILTER (WHERE root = a) AS BarrasA,
       count(*) FILTER (WHERE root = b) AS BarrasB
FROM reached GROUP BY n, a, b HAVING NOT bool_or(root = a AND bus = b)
