-- Size growth verdict per primary database and snapshot.
WITH e AS (SELECT DISTINCT snapshot_id, db FROM databases WHERE database_role = 'PRIMARY'),
p AS (SELECT snapshot_id, db, v AS p_cur, lag(v) OVER (PARTITION BY db ORDER BY snapshot_id) AS p_prev
      FROM (SELECT snapshot_id, db, CAST(SUM(bytes) AS DOUBLE) / 1073741824 AS v FROM data_files GROUP BY ALL)),
l AS (SELECT snapshot_id, db, v AS l_cur, lag(v) OVER (PARTITION BY db ORDER BY snapshot_id) AS l_prev
      FROM (SELECT snapshot_id, db, CAST(SUM(bytes) AS DOUBLE) / 1073741824 AS v
            FROM (SELECT DISTINCT * FROM segments) GROUP BY ALL)),
j AS (SELECT e.snapshot_id, e.db, p_cur, p_prev, l_cur, l_prev,
             CASE WHEN p_prev = 0 THEN 0.0 ELSE (p_cur - p_prev) / p_prev * 100 END AS pp,
             CASE WHEN l_prev = 0 THEN 0.0 ELSE (l_cur - l_prev) / l_prev * 100 END AS lp
      FROM e LEFT JOIN p USING (snapshot_id, db) LEFT JOIN l USING (snapshot_id, db))
SELECT snapshot_id, 'DB SIZE' AS section, db AS entity,
       CASE WHEN p_prev IS NOT NULL AND l_prev IS NOT NULL THEN 'OK' ELSE 'NO_DATA' END AS status,
       CAST(NULL AS VARCHAR) AS offenders,
       CASE WHEN p_prev IS NOT NULL AND l_prev IS NOT NULL THEN
         printf('%.2f', abs(pp)) || CASE WHEN pp >= 0 THEN '% Increase' ELSE '% Decrease' END
         || ' Physical Size vs Previous Month; '
         || printf('%.2f', abs(lp)) || CASE WHEN lp >= 0 THEN '% Increase' ELSE '% Decrease' END
         || ' Logical Size vs Previous Month'
       ELSE 'No previous snapshot' END AS message
FROM j
