-- Parameters that differ from the instance's previous snapshot.
WITH s AS (SELECT *, lag(snapshot_id) OVER (PARTITION BY db, inst_id ORDER BY snapshot_id) AS before
           FROM (SELECT DISTINCT db, inst_id, snapshot_id FROM parameter)),
c AS (SELECT p.* FROM parameter p JOIN s USING (db, inst_id, snapshot_id) WHERE before IS NOT NULL),
b AS (SELECT s.snapshot_id, p.db, p.inst_id, p.name, p.value FROM parameter p
      JOIN s ON s.db = p.db AND s.inst_id = p.inst_id AND s.before = p.snapshot_id)
SELECT snapshot_id, db, inst_id, name,
       CASE WHEN b.db IS NULL THEN 'added' WHEN c.db IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.value AS prev_value, c.value
FROM c FULL JOIN b USING (snapshot_id, db, inst_id, name)
WHERE b.db IS NULL OR c.db IS NULL OR b.value IS DISTINCT FROM c.value
