-- Last completed backup per database, snapshot and input type, with attempts since.
WITH a AS (SELECT snapshot_id, db, MAX(as_of) AS as_of FROM databases GROUP BY ALL),
j AS (SELECT b.*, a.as_of FROM backup_jobs b JOIN a USING (snapshot_id, db) WHERE b.start_time <= a.as_of),
l AS (SELECT snapshot_id, db, input_type, MAX(as_of) AS as_of,
             MAX(CASE WHEN status = 'COMPLETED' AND end_time IS NOT NULL AND end_time <= as_of THEN end_time END) AS last_success_end,
             MAX(CASE WHEN status = 'COMPLETED' AND end_time IS NOT NULL AND end_time <= as_of THEN start_time END) AS last_start
      FROM j GROUP BY ALL)
SELECT l.snapshot_id, l.db, l.input_type, l.last_success_end,
       round((epoch_us(l.as_of) - epoch_us(l.last_success_end)) / 3.6e9, 2) AS hours_since_success,
       COUNT(*) FILTER (WHERE l.last_start IS NULL OR j.start_time > l.last_start) AS attempts_since_success
FROM l JOIN j USING (snapshot_id, db, input_type)
GROUP BY l.snapshot_id, l.db, l.input_type, l.last_success_end, l.as_of
