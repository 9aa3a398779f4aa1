-- Redo sent to a standby and not applied there, per destination and thread.
WITH d AS (SELECT * FROM databases QUALIFY row_number() OVER (PARTITION BY snapshot_id, db ORDER BY inst_id) = 1),
a AS (SELECT snapshot_id, db, max(as_of) AS as_of FROM databases GROUP BY ALL),
s AS (SELECT l.* FROM archived_log l JOIN d USING (snapshot_id, db, resetlogs_change_no) WHERE standby_dest = 'YES'),
t AS (SELECT snapshot_id, db, dest_id, thread_no, max(sequence_no) AS last_sent,
             max(sequence_no) FILTER (WHERE applied = 'YES') AS last_applied FROM s GROUP BY ALL),
p AS (SELECT snapshot_id, db, dest_id, thread_no, sequence_no, max(s.blocks * s.block_size) AS size, min(first_time) AS first_time
      FROM s JOIN t USING (snapshot_id, db, dest_id, thread_no)
      WHERE last_applied IS NULL OR sequence_no > last_applied GROUP BY ALL)
SELECT t.*, count(p.sequence_no) AS pending_logs, coalesce(sum(size), 0)::DOUBLE / 1073741824 AS pending_gb,
       min(first_time) AS oldest_pending, date_diff('microsecond', min(first_time), any_value(as_of)) / 3600e6 AS exposure_hours
FROM t JOIN a USING (snapshot_id, db) LEFT JOIN p USING (snapshot_id, db, dest_id, thread_no) GROUP BY ALL
