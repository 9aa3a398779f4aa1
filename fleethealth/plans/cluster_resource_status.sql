-- Target and actual state of every cluster resource, from the status lines of each capture.
WITH f AS (SELECT file_path, string_split(file_path, '/') AS p, string_split(content, chr(10)) AS lines FROM bundle_files
           WHERE file_path LIKE '%/crs.txt' AND file_path NOT LIKE 'templates/%'),
l AS (SELECT file_path, p, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM f),
w AS (SELECT *, list_filter(string_split_regex(line, '[ \t\r]+'), lambda x: x <> '') AS words,
             last_value(nullif(regexp_extract(line, '^[^ \t\r]+'), '') IGNORE NULLS) OVER (PARTITION BY file_path ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS resource FROM l),
i AS (SELECT *, list_min(list_filter(range(1, len(words)), lambda k: words[k] IN ('ONLINE', 'OFFLINE', 'INTERMEDIATE', 'UNKNOWN')
                  AND words[k + 1] IN ('ONLINE', 'OFFLINE', 'INTERMEDIATE', 'UNKNOWN'))) AS k FROM w)
SELECT p[1] AS site, string_split(p[2], '_')[1] AS snapshot_id, CASE WHEN len(p) >= 4 THEN p[3] END AS server, line_no::BIGINT AS line_no,
       resource, words[k] AS target, words[k + 1] AS state,
       nullif(trim(regexp_extract(line, '^[ \t\r]*(?:[^ \t\r]+[ \t\r]+){' || (k - 1) || '}[A-Z]+[ \t\r]+[A-Z]+(.*)', 1), chr(32) || chr(9) || chr(13)), '') AS details,
       words[k] = 'ONLINE' AND words[k + 1] <> 'ONLINE' AS down
FROM i WHERE k IS NOT NULL
