-- Bundle files labelled by site, snapshot, server, instance and kind; one AWR report per folder selected.
WITH p AS (
  SELECT file_path, string_split(file_path, '/') AS parts, string_split(file_path, '/')[-1] AS name
  FROM bundle_files WHERE NOT starts_with(file_path, 'templates/')),
c AS (
  SELECT file_path, parts[1] AS site, split_part(parts[2], '_', 1) AS snapshot_id,
         CASE WHEN len(parts) >= 4 THEN parts[3] END AS server,
         CASE WHEN len(parts) = 5 THEN parts[4] END AS instance,
         CASE WHEN name = 'FS.txt' THEN 'fs' WHEN name = 'top.txt' THEN 'top'
              WHEN name = 'lstnr.txt' THEN 'lstnr' WHEN name = 'crs.txt' THEN 'crs'
              WHEN regexp_full_match(name, 'awrrpt_[0-9]+_[0-9]+_[0-9]+\.html') THEN 'awr'
              WHEN name = 'findings.md' THEN 'findings'
              WHEN ends_with(name, '.txt') THEN lower(name[1:len(name) - 4])
              ELSE 'other' END AS kind,
         CASE WHEN regexp_full_match(name, 'awrrpt_[0-9]+_[0-9]+_[0-9]+\.html')
              THEN CAST(regexp_extract(name, 'awrrpt_[0-9]+_([0-9]+)_', 1) AS BIGINT) END AS awr_begin,
         CASE WHEN regexp_full_match(name, 'awrrpt_[0-9]+_[0-9]+_[0-9]+\.html')
              THEN CAST(regexp_extract(name, '_([0-9]+)\.html$', 1) AS BIGINT) END AS awr_end
  FROM p)
SELECT *, CASE WHEN kind = 'awr' THEN row_number() OVER (
              PARTITION BY site, snapshot_id, server, instance, kind
              ORDER BY awr_end DESC, awr_begin DESC, file_path) = 1 ELSE true END AS selected
FROM c
