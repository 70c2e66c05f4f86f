-- Every cascade row unchanged plus the three provenance columns.
SELECT *, 'analyst' AS "User", DATE '2024-01-01' AS DateStudy, 'base' AS NameStudy
FROM blk_ser
