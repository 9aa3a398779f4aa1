-- Stamp lines whose time is not a real date-time, with their body line count.
WITH l AS (
  SELECT log_path, line_no, line FROM alert_lines
  QUALIFY row_number() OVER (PARTITION BY log_path, line_no ORDER BY shipped_at, line, host) = 1),
s AS (SELECT log_path, line_no, trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS text FROM l),
t AS (SELECT *, regexp_matches(text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AS iso,
             regexp_matches(text, '^\p{L}{3} \p{L}{3}  ?[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} [0-9]{4}') AS legacy
      FROM s WHERE length(text) > 0),
b AS (SELECT *, iso OR legacy AS is_stamp,
             SUM(CASE WHEN iso OR legacy THEN 1 ELSE 0 END) OVER (PARTITION BY log_path ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block_no
      FROM t),
g AS (SELECT log_path, block_no, MIN(CASE WHEN is_stamp THEN line_no END) AS stamp_line_no,
             MAX(CASE WHEN is_stamp THEN text END) AS stamp,
             COUNT(*) FILTER (WHERE NOT is_stamp) AS body_lines,
             string_agg(CASE WHEN NOT is_stamp THEN text END, chr(10) ORDER BY line_no) AS message
      FROM b WHERE block_no > 0 GROUP BY ALL),
blocks AS (
  SELECT log_path, CAST(block_no AS BIGINT) AS block_no, stamp_line_no, stamp,
         CASE WHEN regexp_matches(stamp, '^[0-9]{4}-') THEN try_strptime(substr(stamp, 1, 19), '%Y-%m-%dT%H:%M:%S')
              ELSE try_strptime(regexp_replace(stamp, '^\p{L}{3} (\p{L}{3})  ?([0-9]{1,2}) ([0-9:]{8}) ([0-9]{4}).*$', '\1 \2 \3 \4'),
                                '%b %d %H:%M:%S %Y') END AS block_time,
         message, body_lines
  FROM g)
SELECT log_path, stamp_line_no AS line_no, stamp, body_lines FROM blocks WHERE block_time IS NULL
