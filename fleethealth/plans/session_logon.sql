-- Logon time of session 1 per instance.
SELECT snapshot_id, db, inst_id, strftime(logon_time, '%d/%m/%Y %H:%M:%S') AS logon_text
FROM sessions WHERE sid = 1
