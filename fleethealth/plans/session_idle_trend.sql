-- Inactive sessions holding a process per idle band, against the previous snapshot.
WITH s AS (SELECT DISTINCT snapshot_id, db FROM sessions),
p AS (SELECT *, lag(snapshot_id) OVER (PARTITION BY db ORDER BY snapshot_id) AS prev_snapshot FROM s),
g AS (SELECT p.*, b.band FROM p, (SELECT unnest(['seconds', 'minutes', 'hours', 'days']) AS band) b),
c AS (SELECT snapshot_id, db,
             CASE WHEN last_call_et < 60 THEN 'seconds' WHEN last_call_et < 3600 THEN 'minutes'
                  WHEN last_call_et < 86400 THEN 'hours' ELSE 'days' END AS band, COUNT(*) AS n
      FROM sessions WHERE status = 'INACTIVE' AND paddr IS NOT NULL GROUP BY ALL)
SELECT g.snapshot_id, g.db, g.band, COALESCE(c.n, 0) AS sessions,
       CASE WHEN g.prev_snapshot IS NOT NULL THEN COALESCE(pc.n, 0) END AS prev_sessions,
       COALESCE(c.n, 0) - CASE WHEN g.prev_snapshot IS NOT NULL THEN COALESCE(pc.n, 0) END AS change
FROM g LEFT JOIN c ON c.snapshot_id = g.snapshot_id AND c.db = g.db AND c.band = g.band
LEFT JOIN c pc ON pc.snapshot_id = g.prev_snapshot AND pc.db = g.db AND pc.band = g.band
