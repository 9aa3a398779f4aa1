-- Largest apply gap per database and snapshot against the previous snapshot.
WITH d AS (SELECT * FROM databases QUALIFY row_number() OVER (PARTITION BY snapshot_id, db ORDER BY inst_id) = 1),
s AS (SELECT l.snapshot_id, l.db, l.thread_no, MAX(l.sequence_no) - MAX(CASE WHEN l.applied = 'YES' THEN l.sequence_no END) AS gap
      FROM archived_log l JOIN d ON l.snapshot_id = d.snapshot_id AND l.db = d.db
                                 AND l.resetlogs_change_no = d.resetlogs_change_no
      GROUP BY ALL HAVING MAX(CASE WHEN l.applied = 'YES' THEN l.sequence_no END) IS NOT NULL),
m AS (SELECT snapshot_id, db, MAX(gap) AS max_gap FROM s GROUP BY ALL),
p AS (SELECT *, lag(max_gap) OVER (PARTITION BY db ORDER BY snapshot_id) AS prev_max_gap FROM m)
SELECT snapshot_id, db, max_gap, prev_max_gap,
       CASE WHEN prev_max_gap IS NULL THEN NULL WHEN max_gap > prev_max_gap THEN 'worse'
            WHEN max_gap < prev_max_gap THEN 'better' ELSE 'same' END AS trend
FROM p
