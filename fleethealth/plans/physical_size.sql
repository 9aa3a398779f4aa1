-- Physical size in GB per snapshot and database.
SELECT snapshot_id, db, CAST(SUM(bytes) AS DOUBLE) / 1073741824 AS physical_gb
FROM data_files GROUP BY snapshot_id, db
