-- Data guard verdict: threads whose standby has not applied the last sequence.
WITH e AS (SELECT DISTINCT snapshot_id, db FROM databases WHERE database_role = 'PRIMARY'),
d AS (SELECT * FROM databases QUALIFY row_number() OVER (PARTITION BY snapshot_id, db ORDER BY inst_id) = 1),
s AS (SELECT l.snapshot_id, l.db, l.thread_no, MAX(l.sequence_no) AS p,
             MAX(CASE WHEN l.applied = 'YES' THEN l.sequence_no END) AS a
      FROM archived_log l JOIN d ON l.snapshot_id = d.snapshot_id AND l.db = d.db
                                 AND l.resetlogs_change_no = d.resetlogs_change_no
      GROUP BY ALL HAVING MAX(CASE WHEN l.applied = 'YES' THEN l.sequence_no END) IS NOT NULL),
g AS (SELECT snapshot_id, db, COUNT(*) AS n,
             string_agg(CASE WHEN p IS NULL OR a IS NULL OR p <> a THEN CAST(thread_no AS VARCHAR) END, ', ' ORDER BY thread_no) AS offenders
      FROM s GROUP BY ALL)
SELECT e.snapshot_id, 'DATA GUARD' AS section, e.db AS entity,
       CASE WHEN g.n IS NULL THEN 'NO_DATA' WHEN g.offenders IS NOT NULL THEN 'ALERT' ELSE 'OK' END AS status,
       g.offenders,
       CASE WHEN g.n IS NULL THEN 'No data guards detected'
            WHEN g.offenders IS NOT NULL THEN 'Primary and standby in thread/s ' || g.offenders || ' is/are out-of-sync'
            ELSE 'Primary and standby are in-sync' END AS message
FROM e LEFT JOIN g USING (snapshot_id, db)
