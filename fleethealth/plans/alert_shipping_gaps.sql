-- Hours in which a host's alert logs were written to but none of its lines arrived.
WITH a AS (SELECT DISTINCT host, shipped_at FROM alert_lines),
w AS (SELECT DISTINCT host, modified_at FROM log_checks WHERE modified_at IS NOT NULL),
n AS (SELECT w.host, modified_at, shipped_at AS shipped_again FROM w ASOF LEFT JOIN a ON w.host = a.host AND w.modified_at <= a.shipped_at),
g AS (SELECT host, shipped_again, min(modified_at) AS active_from, count(*) AS writes FROM n GROUP BY ALL),
c AS (SELECT host, max(checked_at) AS checked_at FROM log_checks GROUP BY ALL),
t AS (SELECT g.*, a.shipped_at AS last_shipped, date_diff('microsecond', active_from, coalesce(shipped_again, checked_at)) AS us
      FROM g JOIN c USING (host) ASOF LEFT JOIN a ON g.host = a.host AND g.active_from > a.shipped_at)
SELECT host, active_from, shipped_again, last_shipped, us // 1000000 AS gap_s, writes FROM t WHERE us > 3600000000
