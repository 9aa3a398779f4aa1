-- Days far above the previous week's archived redo level (z > 3).
WITH d AS (SELECT snapshot_id, db, CAST(completion_time AS DATE) AS day,
                  CAST(SUM(blocks * block_size) AS DOUBLE) / 1073741824 AS size_gb
           FROM archived_log WHERE dest_id = 1 AND completion_time IS NOT NULL GROUP BY ALL),
span AS (SELECT snapshot_id, db, MIN(day) AS d0, MAX(day) AS d1 FROM d GROUP BY ALL),
cal AS (SELECT snapshot_id, db, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
f AS (SELECT c.snapshot_id, c.db, c.day, COALESCE(d.size_gb, 0.0) AS size_gb
      FROM cal c LEFT JOIN d USING (snapshot_id, db, day)),
w AS (SELECT *, COUNT(*) OVER prev7 AS n, AVG(size_gb) OVER prev7 AS mean_gb, stddev_pop(size_gb) OVER prev7 AS sd_gb
      FROM f WINDOW prev7 AS (PARTITION BY snapshot_id, db ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT snapshot_id, db, day, size_gb, mean_gb, sd_gb, (size_gb - mean_gb) / sd_gb AS z
FROM w WHERE n = 7 AND sd_gb > 0 AND (size_gb - mean_gb) / sd_gb > 3
