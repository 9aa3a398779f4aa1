-- Runs of at least two consecutive backup jobs that did not complete.
WITH o AS (SELECT *, status IS DISTINCT FROM 'COMPLETED' AS failed,
                  row_number() OVER (PARTITION BY snapshot_id, db ORDER BY start_time, session_key) AS rn
           FROM backup_jobs),
g AS (SELECT *, rn - row_number() OVER (PARTITION BY snapshot_id, db, failed ORDER BY start_time, session_key) AS island
      FROM o),
r AS (SELECT snapshot_id, db, island, MIN(rn) AS first_rn, arg_min(start_time, rn) AS first_start,
             arg_max(start_time, rn) AS last_start, COUNT(*) AS jobs,
             COALESCE(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))), []) AS statuses
      FROM g WHERE failed GROUP BY ALL HAVING COUNT(*) >= 2)
SELECT snapshot_id, db, CAST(row_number() OVER (PARTITION BY snapshot_id, db ORDER BY first_rn) AS INTEGER) AS streak_no,
       first_start, last_start, jobs, statuses
FROM r
