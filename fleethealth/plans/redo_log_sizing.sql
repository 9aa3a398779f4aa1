-- True switches per redo thread, its busiest hour, and the log size for four switches in that hour.
WITH a AS (SELECT snapshot_id, db, max(as_of) AS as_of FROM databases GROUP BY ALL),
s AS (SELECT DISTINCT h.snapshot_id, h.db, thread_no, sequence_no, first_time FROM log_history h JOIN a USING (snapshot_id, db)
      WHERE date_trunc('day', first_time) > as_of - INTERVAL 40 DAY),
h AS (SELECT snapshot_id, db, thread_no, date_trunc('hour', first_time)::TIMESTAMP AS hour, count(*) AS n FROM s GROUP BY ALL),
p AS (SELECT *, sum(n) OVER w AS switches, count(*) FILTER (WHERE n > 4) OVER w AS busy_hours FROM h
      WINDOW w AS (PARTITION BY snapshot_id, db, thread_no)
      QUALIFY row_number() OVER (PARTITION BY snapshot_id, db, thread_no ORDER BY n DESC, hour DESC) = 1),
g AS (SELECT snapshot_id, db, thread_no, min(bytes) / 1048576.0::DOUBLE AS log_mb FROM log GROUP BY ALL)
SELECT p.snapshot_id, p.db, p.thread_no, switches::BIGINT AS switches, n AS peak_switches, hour AS peak_hour, busy_hours, log_mb,
       CASE WHEN n < 4 THEN log_mb ELSE log_mb * n / 4 END AS advised_mb
FROM p LEFT JOIN g USING (snapshot_id, db, thread_no)
