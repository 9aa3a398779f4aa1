-- Fleet storage totals per snapshot.
WITH p AS (SELECT snapshot_id, db, CAST(SUM(bytes) AS DOUBLE) / 1073741824 AS g FROM data_files GROUP BY ALL),
l AS (SELECT snapshot_id, CAST(SUM(bytes) AS DOUBLE) / 1073741824 AS g FROM (SELECT DISTINCT * FROM segments) GROUP BY ALL),
c AS (SELECT snapshot_id, db, tablespace_name, SUM(bytes) AS cur_b,
             SUM(CASE WHEN autoextensible = 'YES' THEN maxblocks * 8192 ELSE bytes END) AS max_b
      FROM data_files GROUP BY ALL),
f AS (SELECT snapshot_id, db, tablespace_name, SUM(bytes) AS free_b FROM (SELECT DISTINCT * FROM free_space) GROUP BY ALL),
u AS (SELECT c.*, CAST(cur_b AS HUGEINT) - CAST(round(COALESCE(free_b, 0) / 1048576.0) AS HUGEINT) * 1048576 AS used_b
      FROM c LEFT JOIN f USING (snapshot_id, db, tablespace_name)),
t AS (SELECT snapshot_id, COUNT(*) AS tablespaces,
             COUNT(*) FILTER (WHERE max_b IS NOT NULL AND max_b <> 0
                              AND sign(used_b) * sign(max_b) * ((abs(used_b) * 200 + abs(max_b)) // (2 * abs(max_b))) > 80) AS over_80
      FROM u GROUP BY ALL),
pp AS (SELECT snapshot_id, COUNT(DISTINCT db) AS databases, SUM(g) AS physical_gb FROM p GROUP BY ALL)
SELECT pp.snapshot_id, pp.databases, pp.physical_gb, COALESCE(l.g, 0.0) AS logical_gb,
       COALESCE(t.tablespaces, 0) AS tablespaces, COALESCE(t.over_80, 0) AS over_80
FROM pp LEFT JOIN l USING (snapshot_id) LEFT JOIN t USING (snapshot_id)
