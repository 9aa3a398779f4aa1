-- Logical size in GB per snapshot and database; repeated rows count once.
SELECT snapshot_id, db, CAST(SUM(bytes) AS DOUBLE) / 1073741824 AS logical_gb
FROM (SELECT DISTINCT * FROM segments) GROUP BY snapshot_id, db
