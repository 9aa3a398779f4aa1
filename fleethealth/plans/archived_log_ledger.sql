-- One row per archived log that any export holds, as its newest export shows it.
SELECT db, dest_id, thread_no, resetlogs_change_no, sequence_no, name, first_time, completion_time, blocks, block_size,
       applied, deleted, min(snapshot_id) OVER w AS first_snapshot, max(snapshot_id) OVER w AS last_snapshot
FROM archived_log
WINDOW w AS (PARTITION BY db, dest_id, thread_no, resetlogs_change_no, sequence_no)
QUALIFY row_number() OVER (PARTITION BY db, dest_id, thread_no, resetlogs_change_no, sequence_no
                           ORDER BY snapshot_id DESC, recid DESC) = 1
