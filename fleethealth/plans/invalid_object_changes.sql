-- Objects that became invalid or stopped being invalid since the previous snapshot.
WITH sn AS (SELECT db, snapshot_id, lag(snapshot_id) OVER (PARTITION BY db ORDER BY snapshot_id) AS prev
            FROM (SELECT DISTINCT db, snapshot_id FROM objects)),
pairs AS (SELECT * FROM sn WHERE prev IS NOT NULL),
cur AS (SELECT o.*, p.prev FROM objects o JOIN pairs p USING (db, snapshot_id)),
old AS (SELECT o.*, p.snapshot_id AS cur_snap FROM objects o JOIN pairs p ON o.db = p.db AND o.snapshot_id = p.prev)
SELECT c.snapshot_id, c.db, c.object_id, c.owner, c.object_name, c.object_type, 'NEW_INVALID' AS change
FROM cur c LEFT JOIN old o ON o.db = c.db AND o.cur_snap = c.snapshot_id AND o.object_id = c.object_id
WHERE c.status = 'INVALID' AND (o.status IS NULL OR o.status <> 'INVALID')
UNION ALL
SELECT o.cur_snap, o.db, o.object_id, COALESCE(c.owner, o.owner), COALESCE(c.object_name, o.object_name),
       COALESCE(c.object_type, o.object_type), 'RESOLVED'
FROM old o LEFT JOIN cur c ON o.db = c.db AND o.cur_snap = c.snapshot_id AND o.object_id = c.object_id
WHERE o.status = 'INVALID' AND (c.status IS NULL OR c.status <> 'INVALID')
