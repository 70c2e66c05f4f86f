-- Electrical islands: for each bus at a line end, the least bus reachable
-- through lines and the number of buses in that island.
WITH RECURSIVE e(a, b) AS (
    SELECT BarA, BarB FROM blk_lin WHERE BarA IS NOT NULL AND BarB IS NOT NULL
    UNION SELECT BarB, BarA FROM blk_lin WHERE BarA IS NOT NULL AND BarB IS NOT NULL
), nodes(n) AS (
    SELECT BarA FROM blk_lin WHERE BarA IS NOT NULL UNION SELECT BarB FROM blk_lin WHERE BarB IS NOT NULL
), reach(src, dst) AS (
    SELECT n, n FROM nodes
    UNION SELECT r.src, e.b FROM reach r JOIN e ON r.dst = e.a
)
SELECT src AS BarNum, min(dst) AS isla, count(DISTINCT dst) AS tamano FROM reach GROUP BY src
