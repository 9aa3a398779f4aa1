-- Inactive sessions holding a process, with an idle label.
SELECT snapshot_id, db, inst_id, sid, serial_no, username,
       upper(strftime(logon_time, '%d-%b-%Y %H:%M:%S')) AS logon_text,
       status, machine, port, program, last_call_et,
       CASE WHEN last_call_et < 60 THEN CAST(last_call_et AS VARCHAR) || ' Seconds'
            WHEN last_call_et < 3600 THEN CAST(CAST(round(CAST(last_call_et AS DECIMAL(20,0)) / 60) AS BIGINT) AS VARCHAR) || ' Minutes'
            WHEN last_call_et < 86400 THEN regexp_replace(CAST(round(CAST(last_call_et AS DECIMAL(20,4)) / 3600, 1) AS DECIMAL(20,1))::VARCHAR, '\.0$', '') || ' Hour(s)'
            ELSE regexp_replace(CAST(round(CAST(last_call_et AS DECIMAL(20,4)) / 86400, 1) AS DECIMAL(20,1))::VARCHAR, '\.0$', '') || ' Day(s)'
       END AS idle
FROM sessions WHERE status = 'INACTIVE' AND paddr IS NOT NULL
