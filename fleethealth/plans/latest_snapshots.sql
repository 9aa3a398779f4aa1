-- Current and previous snapshot of each site by snapshot name.
WITH s AS (SELECT DISTINCT split_part(file_path, '/', 1) AS site,
                  split_part(split_part(file_path, '/', 2), '_', 1) AS snapshot_id
           FROM bundle_files WHERE NOT starts_with(file_path, 'templates/')),
r AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY snapshot_id DESC) AS pos FROM s)
SELECT site, snapshot_id, CASE pos WHEN 1 THEN 'current' ELSE 'previous' END AS position
FROM r WHERE pos <= 2
