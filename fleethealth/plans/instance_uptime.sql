-- Database attributes beside each instance's host, logins and startup time.
WITH d AS (SELECT * FROM databases QUALIFY row_number() OVER (PARTITION BY snapshot_id, db ORDER BY inst_id) = 1)
SELECT i.snapshot_id, i.db, d.name, d.db_unique_name, d.database_role, d.log_mode, d.open_mode,
       i.inst_id, i.instance_name, i.host_name, i.logins,
       strftime(i.startup_time, '%d-%m-%Y %H:%M:%S') AS startup_text
FROM instances i JOIN d USING (snapshot_id, db)
