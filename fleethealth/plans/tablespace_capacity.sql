-- Per tablespace: current and max MB, used and free vs max, percent used
-- rounded half away from zero from exact integers.
WITH c AS (
  SELECT snapshot_id, db, tablespace_name,
         SUM(bytes) AS cur_b,
         SUM(CASE WHEN autoextensible = 'YES' THEN maxblocks * 8192 ELSE bytes END) AS max_b
  FROM data_files GROUP BY ALL),
f AS (SELECT snapshot_id, db, tablespace_name, SUM(bytes) AS free_b
      FROM (SELECT DISTINCT * FROM free_space) GROUP BY ALL),
j AS (
  SELECT c.*, CAST(cur_b AS HUGEINT)
              - CAST(round(COALESCE(free_b, 0) / 1048576.0) AS HUGEINT) * 1048576 AS used_b
  FROM c LEFT JOIN f USING (snapshot_id, db, tablespace_name))
SELECT snapshot_id, db, tablespace_name,
       cur_b / 1048576.0 AS cur_mb, max_b / 1048576.0 AS max_mb,
       used_b / 1048576.0 AS total_used,
       (max_b - used_b) / 1048576.0 AS total_free,
       CASE WHEN max_b IS NULL OR max_b = 0 THEN NULL
            ELSE CAST(sign(used_b) * sign(max_b) * ((abs(used_b) * 200 + abs(max_b)) // (2 * abs(max_b))) AS BIGINT)
       END AS upercent
FROM j
