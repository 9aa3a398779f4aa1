-- Top ten segments per database by growth between its latest two snapshots.
WITH s AS (SELECT DISTINCT * FROM segments),
sn AS (SELECT db, snapshot_id, row_number() OVER (PARTITION BY db ORDER BY snapshot_id DESC) AS pos
       FROM (SELECT DISTINCT db, snapshot_id FROM s)),
two AS (SELECT db FROM sn GROUP BY db HAVING COUNT(*) >= 2),
g AS (SELECT s.db, owner, segment_name, partition_name, segment_type,
             COALESCE(SUM(CASE WHEN pos = 2 THEN bytes END), 0) AS prev_bytes,
             COALESCE(SUM(CASE WHEN pos = 1 THEN bytes END), 0) AS cur_bytes
      FROM s JOIN sn USING (db, snapshot_id) JOIN two USING (db)
      WHERE pos <= 2 GROUP BY ALL)
SELECT db, CAST(row_number() OVER (PARTITION BY db ORDER BY cur_bytes - prev_bytes DESC, owner, segment_name,
                                    partition_name NULLS FIRST, segment_type) AS INTEGER) AS rank,
       owner, segment_name, partition_name, segment_type, prev_bytes, cur_bytes, cur_bytes - prev_bytes AS growth_bytes
FROM g QUALIFY rank <= 10
