-- Backup verdict: start times of recent (4-day) backups that did not complete.
WITH e AS (SELECT DISTINCT snapshot_id, db FROM databases WHERE database_role = 'PRIMARY'),
a AS (SELECT snapshot_id, db, MAX(as_of) AS as_of FROM databases GROUP BY ALL),
r AS (SELECT b.* FROM backup_jobs b JOIN a USING (snapshot_id, db)
      WHERE b.start_time BETWEEN a.as_of - INTERVAL 4 DAY AND a.as_of),
g AS (SELECT snapshot_id, db, COUNT(*) AS n,
             string_agg(CASE WHEN status IS DISTINCT FROM 'COMPLETED' THEN strftime(start_time, '%d-%m-%Y %H:%M:%S') END,
                        ', ' ORDER BY start_time, session_key) AS offenders
      FROM r GROUP BY ALL)
SELECT e.snapshot_id, 'BACKUP' AS section, e.db AS entity,
       CASE WHEN g.n IS NULL THEN 'NO_DATA' WHEN g.offenders IS NOT NULL THEN 'ALERT' ELSE 'OK' END AS status,
       g.offenders,
       CASE WHEN g.n IS NULL THEN 'No backups detected'
            WHEN g.offenders IS NOT NULL THEN 'Backups started on ' || g.offenders || ' is/are incomplete'
            ELSE 'All backups on report are completed' END AS message
FROM e LEFT JOIN g USING (snapshot_id, db)
