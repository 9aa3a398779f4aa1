-- Tablespace verdict: names above 80% of their maximum size.
WITH e AS (SELECT DISTINCT snapshot_id, db FROM databases WHERE database_role = 'PRIMARY'),
c AS (
  SELECT snapshot_id, db, tablespace_name, SUM(bytes) AS cur_b,
         SUM(CASE WHEN autoextensible = 'YES' THEN maxblocks * 8192 ELSE bytes END) AS max_b
  FROM data_files GROUP BY ALL),
f AS (SELECT snapshot_id, db, tablespace_name, SUM(bytes) AS free_b FROM (SELECT DISTINCT * FROM free_space) GROUP BY ALL),
u AS (SELECT c.*, CAST(cur_b AS HUGEINT) - CAST(round(COALESCE(free_b, 0) / 1048576.0) AS HUGEINT) * 1048576 AS used_b
      FROM c LEFT JOIN f USING (snapshot_id, db, tablespace_name)),
t AS (SELECT snapshot_id, db, tablespace_name,
             CASE WHEN max_b IS NULL OR max_b = 0 THEN NULL
                  ELSE sign(used_b) * sign(max_b) * ((abs(used_b) * 200 + abs(max_b)) // (2 * abs(max_b))) END AS upercent
      FROM u),
a AS (SELECT snapshot_id, db, COUNT(*) AS n,
             string_agg(CASE WHEN upercent > 80 THEN tablespace_name END, ', ' ORDER BY upercent DESC, tablespace_name) AS offenders
      FROM t GROUP BY ALL)
SELECT e.snapshot_id, 'TABLESPACE' AS section, e.db AS entity,
       CASE WHEN a.n IS NULL THEN 'NO_DATA' WHEN a.offenders IS NOT NULL THEN 'ALERT' ELSE 'OK' END AS status,
       a.offenders,
       CASE WHEN a.n IS NULL THEN 'No tablespaces detected'
            WHEN a.offenders IS NOT NULL THEN a.offenders || ' is/are above 80% usage'
            ELSE 'Tablespaces are at a good level' END AS message
FROM e LEFT JOIN a USING (snapshot_id, db)
