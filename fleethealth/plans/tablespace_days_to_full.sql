-- Straight-line projection of used MB per tablespace to its maximum.
WITH c AS (
  SELECT snapshot_id, db, tablespace_name, SUM(bytes) AS cur_b,
         SUM(CASE WHEN autoextensible = 'YES' THEN maxblocks * 8192 ELSE bytes END) AS max_b
  FROM data_files GROUP BY ALL),
f AS (SELECT snapshot_id, db, tablespace_name, SUM(bytes) AS free_b FROM (SELECT DISTINCT * FROM free_space) GROUP BY ALL),
u AS (SELECT c.*, CAST(cur_b AS HUGEINT) - CAST(round(COALESCE(free_b, 0) / 1048576.0) AS HUGEINT) * 1048576 AS used_b
      FROM c LEFT JOIN f USING (snapshot_id, db, tablespace_name)),
t AS (SELECT snapshot_id, db, tablespace_name, used_b / 1048576.0 AS y, (max_b - used_b) / 1048576.0 AS free_mb,
             CAST(date_diff('day', DATE '2026-01-01', strptime(snapshot_id, '%Y%m%d')::DATE) AS DOUBLE) AS x
      FROM u WHERE used_b IS NOT NULL),
g AS (SELECT db, tablespace_name, COUNT(DISTINCT snapshot_id) AS snaps, COUNT(*) AS points,
             regr_slope(y, x) AS slope, MAX(snapshot_id) AS last_snapshot, arg_max(free_mb, snapshot_id) AS free_mb
      FROM t GROUP BY ALL)
SELECT db, tablespace_name, CAST(points AS INTEGER) AS points, slope AS slope_mb_per_day, last_snapshot, free_mb,
       CASE WHEN free_mb < 0 THEN 0.0 WHEN slope > 0 AND free_mb >= 0 THEN free_mb / slope END AS days_to_full
FROM g WHERE snaps >= 2
