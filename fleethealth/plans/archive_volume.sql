-- Archived redo GB per completion day within 7 days before collection.
WITH a AS (SELECT snapshot_id, db, MAX(as_of) AS as_of FROM databases GROUP BY ALL)
SELECT l.snapshot_id, l.db, CAST(l.completion_time AS DATE) AS day,
       CAST(SUM(l.blocks * l.block_size) AS DOUBLE) / 1073741824 AS size_gb
FROM archived_log l JOIN a USING (snapshot_id, db)
WHERE l.completion_time BETWEEN a.as_of - INTERVAL 7 DAY AND a.as_of
GROUP BY ALL
