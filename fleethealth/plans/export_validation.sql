-- Rows read, repeated, incomplete and kept per export table, snapshot and database.
WITH x AS (
  SELECT 'data_files' AS t, snapshot_id, db, COUNT(*) AS n, COUNT(DISTINCT data_files) AS d,
         COUNT(DISTINCT data_files) FILTER (WHERE autoextensible IS NULL OR db IS NULL OR file_id IS NULL OR file_name IS NULL OR increment_by IS NULL OR maxblocks IS NULL OR maxbytes IS NULL OR online_status IS NULL OR snapshot_id IS NULL OR status IS NULL OR tablespace_name IS NULL) AS m
  FROM data_files GROUP BY ALL
  UNION ALL
  SELECT 'free_space', snapshot_id, db, COUNT(*), COUNT(DISTINCT free_space),
         COUNT(DISTINCT free_space) FILTER (WHERE block_id IS NULL OR blocks IS NULL OR bytes IS NULL OR db IS NULL OR file_id IS NULL OR snapshot_id IS NULL OR tablespace_name IS NULL)
  FROM free_space GROUP BY ALL
  UNION ALL
  SELECT 'segments', snapshot_id, db, COUNT(*), COUNT(DISTINCT segments),
         COUNT(DISTINCT segments) FILTER (WHERE blocks IS NULL OR bytes IS NULL OR db IS NULL OR extents IS NULL OR owner IS NULL OR segment_name IS NULL OR segment_type IS NULL OR snapshot_id IS NULL OR tablespace_name IS NULL)
  FROM segments GROUP BY ALL
  UNION ALL
  SELECT 'objects', snapshot_id, db, COUNT(*), COUNT(DISTINCT objects),
         COUNT(DISTINCT objects) FILTER (WHERE created IS NULL OR db IS NULL OR object_id IS NULL OR object_name IS NULL OR object_type IS NULL OR owner IS NULL OR snapshot_id IS NULL OR status IS NULL)
  FROM objects GROUP BY ALL
  UNION ALL
  SELECT 'databases', snapshot_id, db, COUNT(*), COUNT(DISTINCT databases),
         COUNT(DISTINCT databases) FILTER (WHERE as_of IS NULL OR created IS NULL OR database_role IS NULL OR db IS NULL OR db_unique_name IS NULL OR dbid IS NULL OR inst_id IS NULL OR log_mode IS NULL OR name IS NULL OR open_mode IS NULL OR resetlogs_change_no IS NULL OR snapshot_id IS NULL)
  FROM databases GROUP BY ALL
  UNION ALL
  SELECT 'instances', snapshot_id, db, COUNT(*), COUNT(DISTINCT instances),
         COUNT(DISTINCT instances) FILTER (WHERE database_status IS NULL OR db IS NULL OR host_name IS NULL OR inst_id IS NULL OR instance_name IS NULL OR logins IS NULL OR snapshot_id IS NULL OR startup_time IS NULL OR status IS NULL OR thread_no IS NULL OR version IS NULL)
  FROM instances GROUP BY ALL
  UNION ALL
  SELECT 'archived_log', snapshot_id, db, COUNT(*), COUNT(DISTINCT archived_log),
         COUNT(DISTINCT archived_log) FILTER (WHERE applied IS NULL OR archived IS NULL OR block_size IS NULL OR blocks IS NULL OR db IS NULL OR deleted IS NULL OR dest_id IS NULL OR first_time IS NULL OR name IS NULL OR recid IS NULL OR resetlogs_change_no IS NULL OR sequence_no IS NULL OR snapshot_id IS NULL OR standby_dest IS NULL OR thread_no IS NULL)
  FROM archived_log GROUP BY ALL
  UNION ALL
  SELECT 'log_history', snapshot_id, db, COUNT(*), COUNT(DISTINCT log_history),
         COUNT(DISTINCT log_history) FILTER (WHERE db IS NULL OR first_change_no IS NULL OR first_time IS NULL OR inst_id IS NULL OR recid IS NULL OR sequence_no IS NULL OR snapshot_id IS NULL OR thread_no IS NULL)
  FROM log_history GROUP BY ALL
  UNION ALL
  SELECT 'backup_jobs', snapshot_id, db, COUNT(*), COUNT(DISTINCT backup_jobs),
         COUNT(DISTINCT backup_jobs) FILTER (WHERE db IS NULL OR elapsed_seconds IS NULL OR input_bytes IS NULL OR input_bytes_display IS NULL OR input_type IS NULL OR output_bytes IS NULL OR output_bytes_display IS NULL OR output_device_type IS NULL OR session_key IS NULL OR snapshot_id IS NULL OR start_time IS NULL OR time_taken_display IS NULL)
  FROM backup_jobs GROUP BY ALL
  UNION ALL
  SELECT 'sessions', snapshot_id, db, COUNT(*), COUNT(DISTINCT sessions),
         COUNT(DISTINCT sessions) FILTER (WHERE db IS NULL OR event IS NULL OR inst_id IS NULL OR last_call_et IS NULL OR logon_time IS NULL OR machine IS NULL OR osuser IS NULL OR port IS NULL OR program IS NULL OR seconds_in_wait IS NULL OR serial_no IS NULL OR sid IS NULL OR snapshot_id IS NULL OR sql_address IS NULL OR status IS NULL OR type IS NULL OR wait_class IS NULL)
  FROM sessions GROUP BY ALL)
SELECT t AS table_name, snapshot_id, db, n AS rows_read, n - d AS repeated_rows, m AS missing_required, d - m AS rows_kept
FROM x
