-- Cluster, listener and top captures carried through unchanged.
WITH p AS (SELECT file_path, content, string_split(file_path, '/') AS parts FROM bundle_files
           WHERE NOT starts_with(file_path, 'templates/'))
SELECT parts[1] AS site, split_part(parts[2], '_', 1) AS snapshot_id,
       CASE WHEN len(parts) >= 4 THEN parts[3] END AS server,
       CASE parts[-1] WHEN 'crs.txt' THEN 'crs' WHEN 'lstnr.txt' THEN 'lstnr' ELSE 'top' END AS kind,
       content
FROM p WHERE parts[-1] IN ('crs.txt', 'lstnr.txt', 'top.txt')
