-- Footer of data file usage per snapshot and database.
WITH fr AS (
  SELECT snapshot_id, db, file_id, SUM(bytes) AS free
  FROM (SELECT DISTINCT snapshot_id, db, file_id, block_id, bytes FROM free_space)
  GROUP BY ALL),
u AS (
  SELECT d.snapshot_id, d.db, d.bytes / 1048576.0 AS size_mb,
         CASE WHEN fr.free IS NULL THEN d.bytes ELSE d.bytes - fr.free END / 1048576.0 AS used_mb,
         CASE WHEN d.bytes IS NULL OR d.bytes = 0 THEN NULL
              ELSE CAST(trunc(100.0 * CAST(CASE WHEN fr.free IS NULL THEN d.bytes ELSE d.bytes - fr.free END AS HUGEINT)
                              / d.bytes) AS BIGINT) END AS pct_used
  FROM data_files d LEFT JOIN fr USING (snapshot_id, db, file_id))
SELECT snapshot_id, db, SUM(size_mb) AS total_size_mb, SUM(used_mb) AS total_used_mb,
       AVG(pct_used) AS avg_pct_used
FROM u GROUP BY snapshot_id, db
