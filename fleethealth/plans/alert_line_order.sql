-- One row per log line: its earliest shipped copy (ties: smallest text, then host).
SELECT log_path, line_no, line, host, shipped_at
FROM alert_lines
QUALIFY row_number() OVER (PARTITION BY log_path, line_no ORDER BY shipped_at, line, host) = 1
