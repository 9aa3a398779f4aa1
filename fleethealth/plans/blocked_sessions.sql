-- Sessions blocked by another session.
SELECT snapshot_id, db, inst_id, blocking_session, sid, serial_no, username, wait_class, seconds_in_wait
FROM sessions WHERE blocking_session IS NOT NULL
