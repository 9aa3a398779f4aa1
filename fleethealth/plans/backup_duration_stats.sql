-- Finished backup jobs: count, median, 95th percentile and max of elapsed seconds.
SELECT snapshot_id, db, input_type, COUNT(*) AS jobs,
       quantile_cont(elapsed_seconds, 0.5) AS median_s,
       quantile_cont(elapsed_seconds, 0.95) AS p95_s,
       MAX(elapsed_seconds) AS max_s
FROM backup_jobs WHERE end_time IS NOT NULL GROUP BY ALL
