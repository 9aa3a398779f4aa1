-- Objects locked by sessions at the head of blocking chains.
WITH RECURSIVE e AS (SELECT snapshot_id, db, inst_id, sid, blocking_session AS up FROM sessions WHERE blocking_session IS NOT NULL),
r AS (SELECT *, up AS root FROM e
      UNION SELECT r.snapshot_id, r.db, r.inst_id, r.sid, r.up, e.up FROM r
      JOIN e ON e.snapshot_id = r.snapshot_id AND e.db = r.db AND e.inst_id = r.inst_id AND e.sid = r.root),
h AS (SELECT * FROM r ANTI JOIN e ON e.snapshot_id = r.snapshot_id AND e.db = r.db AND e.inst_id = r.inst_id AND e.sid = r.root)
SELECT h.snapshot_id, h.db, l.object_id, o.owner, o.object_name, o.object_type,
       count(DISTINCT (h.inst_id, h.root)) AS holders, count(DISTINCT (h.inst_id, h.sid)) AS waiting, max(s.seconds_in_wait) AS max_wait_s
FROM h JOIN locked_object l ON l.snapshot_id = h.snapshot_id AND l.db = h.db AND l.inst_id = h.inst_id AND l.session_id = h.root
JOIN sessions s ON s.snapshot_id = h.snapshot_id AND s.db = h.db AND s.inst_id = h.inst_id AND s.sid = h.sid
LEFT JOIN objects o ON o.snapshot_id = h.snapshot_id AND o.db = h.db AND o.object_id = l.object_id
GROUP BY ALL
