-- Previous and current size, delta with arrow and signed percent per mode.
WITH p AS (SELECT snapshot_id, db, CAST(SUM(bytes) AS DOUBLE) / 1073741824 AS v, 'physical' AS mode
           FROM data_files GROUP BY snapshot_id, db),
l AS (SELECT snapshot_id, db, CAST(SUM(bytes) AS DOUBLE) / 1073741824 AS v, 'logical' AS mode
      FROM (SELECT DISTINCT * FROM segments) GROUP BY snapshot_id, db),
s AS (SELECT *, lag(v) OVER (PARTITION BY db, mode ORDER BY snapshot_id) AS prev FROM (SELECT * FROM p UNION ALL SELECT * FROM l)),
d AS (SELECT snapshot_id, db, mode, prev AS prev_gb, v AS cur_gb, v - prev AS delta_gb,
             CASE WHEN prev = 0 THEN 0.0 ELSE (v - prev) / prev * 100 END AS pct
      FROM s WHERE prev IS NOT NULL)
SELECT snapshot_id, db, mode, prev_gb, cur_gb, delta_gb,
       CASE WHEN delta_gb >= 0 THEN '▲' ELSE '▼' END AS arrow,
       printf('%.2f', abs(delta_gb)) || ' GB' AS delta_text,
       CASE WHEN pct >= 0 THEN '+' ELSE '-' END || printf('%.1f', abs(pct)) || '%' AS pct_text
FROM d
