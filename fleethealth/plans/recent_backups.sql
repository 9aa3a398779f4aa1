-- Backup jobs started within 4 and within 3 days before collection.
WITH a AS (SELECT snapshot_id, db, MAX(as_of) AS as_of FROM databases GROUP BY ALL),
w AS (SELECT unnest([4, 3]) AS window_days)
SELECT b.snapshot_id, b.db, CAST(w.window_days AS INTEGER) AS window_days, b.session_key, b.start_time,
       strftime(b.start_time, '%d-%m-%Y %H:%M:%S') AS start_text,
       strftime(b.end_time, '%d-%m-%Y %H:%M:%S') AS end_text,
       b.output_device_type, b.input_type, b.status, b.time_taken_display,
       b.input_bytes_display, b.output_bytes_display
FROM backup_jobs b JOIN a USING (snapshot_id, db), w
WHERE b.start_time BETWEEN a.as_of - to_days(w.window_days) AND a.as_of
