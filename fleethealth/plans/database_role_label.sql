-- Role label per database by name; without a topology mapping every database is unknown.
SELECT snapshot_id, db, name, 'unknown' AS role_label,
       'unknown_db_archivelogswitch_19c.csv' AS report_file
FROM databases
QUALIFY row_number() OVER (PARTITION BY snapshot_id, db ORDER BY inst_id) = 1
