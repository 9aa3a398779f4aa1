-- Three busiest hours per database and snapshot, each switch counted once.
WITH s AS (SELECT DISTINCT snapshot_id, db, thread_no, sequence_no, first_time FROM log_history),
h AS (SELECT snapshot_id, db, CAST(hour(first_time) AS INTEGER) AS hour, COUNT(*) AS switches FROM s GROUP BY ALL)
SELECT snapshot_id, db, CAST(row_number() OVER (PARTITION BY snapshot_id, db ORDER BY switches DESC, hour) AS INTEGER) AS rank,
       hour, switches
FROM h QUALIFY rank <= 3
