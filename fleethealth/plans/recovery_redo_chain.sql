-- Redo that a recovery from the last full backup needs, number by number.
WITH cur AS (SELECT snapshot_id, db, arg_min(resetlogs_change_no, inst_id) AS resetlogs_change_no FROM databases GROUP BY ALL),
l AS (SELECT a.* FROM archived_log a JOIN cur USING (snapshot_id, db, resetlogs_change_no) WHERE standby_dest = 'NO'),
b AS (SELECT snapshot_id, db, max(start_time) AS base_start FROM backup_jobs
      WHERE input_type = 'DB FULL' AND status = 'COMPLETED' GROUP BY ALL),
t AS (SELECT snapshot_id, db, thread_no, base_start,
             coalesce(max(sequence_no) FILTER (first_time <= base_start), min(sequence_no)) AS lo, max(sequence_no) AS hi
      FROM l LEFT JOIN b USING (snapshot_id, db) GROUP BY snapshot_id, db, thread_no, base_start),
n AS (SELECT snapshot_id, db, thread_no, unnest(generate_series(lo, hi)) AS sequence_no FROM t),
d AS (SELECT snapshot_id, db, thread_no, sequence_no, max(blocks * block_size) AS size FROM l
      WHERE archived = 'YES' AND deleted = 'NO' GROUP BY ALL),
r AS (SELECT snapshot_id, db, thread_no, count(*) - count(size) AS missing,
             min(sequence_no) FILTER (size IS NULL) AS first_missing, coalesce(sum(size), 0) / 1073741824.0 AS redo_gb
      FROM n LEFT JOIN d USING (snapshot_id, db, thread_no, sequence_no) GROUP BY ALL)
SELECT snapshot_id, db, thread_no, base_start,
       CASE WHEN base_start IS NOT NULL THEN lo END AS first_needed, CASE WHEN base_start IS NOT NULL THEN hi END AS last_needed,
       CASE WHEN base_start IS NOT NULL THEN missing END AS missing,
       CASE WHEN base_start IS NOT NULL THEN first_missing END AS first_missing,
       CASE WHEN base_start IS NOT NULL THEN redo_gb END AS redo_gb
FROM t JOIN r USING (snapshot_id, db, thread_no)
