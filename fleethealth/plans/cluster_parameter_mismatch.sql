-- Parameters that the instances of one database don't all set to the same value.
WITH c AS (SELECT snapshot_id, db, count(DISTINCT inst_id) AS instances FROM parameter GROUP BY ALL)
SELECT snapshot_id, db, name, list(inst_id || coalesce('=' || value, '') ORDER BY inst_id) AS settings,
       any_value(instances) - count(*) AS absent
FROM parameter JOIN c USING (snapshot_id, db)
WHERE name NOT IN ('instance_name', 'instance_number', 'thread', 'undo_tablespace')
GROUP BY snapshot_id, db, name
HAVING any_value(instances) > count(*) OR count(DISTINCT coalesce('=' || value, '')) > 1
