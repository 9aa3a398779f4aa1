-- Per redo thread of the current incarnation: last archived, last applied, gap.
WITH d AS (SELECT * FROM databases QUALIFY row_number() OVER (PARTITION BY snapshot_id, db ORDER BY inst_id) = 1),
g AS (
  SELECT l.snapshot_id, l.db, d.name AS db_name, l.thread_no,
         MAX(l.sequence_no) AS last_seq_primary,
         MAX(CASE WHEN l.applied = 'YES' THEN l.sequence_no END) AS last_seq_applied
  FROM archived_log l JOIN d ON l.snapshot_id = d.snapshot_id AND l.db = d.db
                             AND l.resetlogs_change_no = d.resetlogs_change_no
  GROUP BY ALL)
SELECT *, last_seq_primary - last_seq_applied AS gap FROM g WHERE last_seq_applied IS NOT NULL
