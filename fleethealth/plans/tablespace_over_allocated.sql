-- Tablespaces at least 80 percent used by current file sizes.
WITH t AS (SELECT snapshot_id, db, tablespace_name, SUM(bytes) / 1048576.0 AS total_mb
           FROM data_files GROUP BY ALL),
f AS (SELECT snapshot_id, db, tablespace_name, SUM(bytes) / 1048576.0 AS free_mb
      FROM (SELECT DISTINCT * FROM free_space) GROUP BY ALL)
SELECT t.snapshot_id, t.db, t.tablespace_name, f.free_mb, t.total_mb,
       (t.total_mb - f.free_mb) / t.total_mb * 100 AS pct_used
FROM t LEFT JOIN f USING (snapshot_id, db, tablespace_name)
WHERE (t.total_mb - f.free_mb) / t.total_mb * 100 >= 80
