-- Tablespace percent used scaled to 0..1 within each database.
WITH c AS (
  SELECT snapshot_id, db, tablespace_name, SUM(bytes) AS cur_b,
         SUM(CASE WHEN autoextensible = 'YES' THEN maxblocks * 8192 ELSE bytes END) AS max_b
  FROM data_files GROUP BY ALL),
f AS (SELECT snapshot_id, db, tablespace_name, SUM(bytes) AS free_b FROM (SELECT DISTINCT * FROM free_space) GROUP BY ALL),
u AS (SELECT c.*, CAST(cur_b AS HUGEINT) - CAST(round(COALESCE(free_b, 0) / 1048576.0) AS HUGEINT) * 1048576 AS used_b
      FROM c LEFT JOIN f USING (snapshot_id, db, tablespace_name)),
t AS (SELECT snapshot_id, db, tablespace_name,
             CASE WHEN max_b IS NULL OR max_b = 0 THEN NULL
                  ELSE CAST(sign(used_b) * sign(max_b) * ((abs(used_b) * 200 + abs(max_b)) // (2 * abs(max_b))) AS BIGINT) END AS upercent
      FROM u),
m AS (SELECT *, MIN(upercent) OVER (PARTITION BY snapshot_id, db) AS lo, MAX(upercent) OVER (PARTITION BY snapshot_id, db) AS hi FROM t)
SELECT snapshot_id, db, tablespace_name, upercent,
       CASE WHEN upercent IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (upercent - lo) / (hi - lo) END AS score
FROM m
