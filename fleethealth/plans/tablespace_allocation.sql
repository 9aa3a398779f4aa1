-- Per permanent tablespace in GB: usage, allocation limit, physical size, percent.
WITH d AS (
  SELECT snapshot_id, db, tablespace_name,
         SUM(CASE WHEN autoextensible = 'NO' THEN bytes WHEN autoextensible = 'YES' THEN maxbytes END) AS alloc_b,
         SUM(bytes) AS phys_b
  FROM data_files GROUP BY ALL),
s AS (SELECT snapshot_id, db, tablespace_name, SUM(bytes) AS used_b
      FROM (SELECT DISTINCT * FROM segments) GROUP BY ALL)
SELECT d.snapshot_id, d.db, d.tablespace_name,
       COALESCE(s.used_b, 0) / 1073741824.0 AS used_gb,
       alloc_b / 1073741824.0 AS alloc_gb, phys_b / 1073741824.0 AS physical_gb,
       CASE WHEN alloc_b IS NULL OR alloc_b = 0 THEN NULL
            ELSE CAST(round(CAST(COALESCE(s.used_b, 0) AS DECIMAL(38,0)) * 100 / CAST(alloc_b AS DECIMAL(38,0)), 0) AS BIGINT) END AS pct_used
FROM d LEFT JOIN s USING (snapshot_id, db, tablespace_name)
