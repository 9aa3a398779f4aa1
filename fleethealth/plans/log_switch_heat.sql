-- Hourly log-switch counts scaled to 0..1 with one min and max per database matrix.
WITH a AS (SELECT snapshot_id, db, MAX(as_of) AS as_of FROM databases GROUP BY ALL),
m AS (
SELECT h.snapshot_id, h.db, d.name, CAST(h.first_time AS DATE) AS day,
       SUM(CASE WHEN hour(h.first_time) = 0 THEN 1 ELSE 0 END) AS h00,
       SUM(CASE WHEN hour(h.first_time) = 1 THEN 1 ELSE 0 END) AS h01,
       SUM(CASE WHEN hour(h.first_time) = 2 THEN 1 ELSE 0 END) AS h02,
       SUM(CASE WHEN hour(h.first_time) = 3 THEN 1 ELSE 0 END) AS h03,
       SUM(CASE WHEN hour(h.first_time) = 4 THEN 1 ELSE 0 END) AS h04,
       SUM(CASE WHEN hour(h.first_time) = 5 THEN 1 ELSE 0 END) AS h05,
       SUM(CASE WHEN hour(h.first_time) = 6 THEN 1 ELSE 0 END) AS h06,
       SUM(CASE WHEN hour(h.first_time) = 7 THEN 1 ELSE 0 END) AS h07,
       SUM(CASE WHEN hour(h.first_time) = 8 THEN 1 ELSE 0 END) AS h08,
       SUM(CASE WHEN hour(h.first_time) = 9 THEN 1 ELSE 0 END) AS h09,
       SUM(CASE WHEN hour(h.first_time) = 10 THEN 1 ELSE 0 END) AS h10,
       SUM(CASE WHEN hour(h.first_time) = 11 THEN 1 ELSE 0 END) AS h11,
       SUM(CASE WHEN hour(h.first_time) = 12 THEN 1 ELSE 0 END) AS h12,
       SUM(CASE WHEN hour(h.first_time) = 13 THEN 1 ELSE 0 END) AS h13,
       SUM(CASE WHEN hour(h.first_time) = 14 THEN 1 ELSE 0 END) AS h14,
       SUM(CASE WHEN hour(h.first_time) = 15 THEN 1 ELSE 0 END) AS h15,
       SUM(CASE WHEN hour(h.first_time) = 16 THEN 1 ELSE 0 END) AS h16,
       SUM(CASE WHEN hour(h.first_time) = 17 THEN 1 ELSE 0 END) AS h17,
       SUM(CASE WHEN hour(h.first_time) = 18 THEN 1 ELSE 0 END) AS h18,
       SUM(CASE WHEN hour(h.first_time) = 19 THEN 1 ELSE 0 END) AS h19,
       SUM(CASE WHEN hour(h.first_time) = 20 THEN 1 ELSE 0 END) AS h20,
       SUM(CASE WHEN hour(h.first_time) = 21 THEN 1 ELSE 0 END) AS h21,
       SUM(CASE WHEN hour(h.first_time) = 22 THEN 1 ELSE 0 END) AS h22,
       SUM(CASE WHEN hour(h.first_time) = 23 THEN 1 ELSE 0 END) AS h23
FROM log_history h
JOIN databases d ON d.snapshot_id = h.snapshot_id AND d.db = h.db
JOIN a ON a.snapshot_id = h.snapshot_id AND a.db = h.db
WHERE CAST(CAST(h.first_time AS DATE) AS TIMESTAMP) > a.as_of - INTERVAL 40 DAY
GROUP BY ALL),
r AS (SELECT *, MIN(least(h00, h01, h02, h03, h04, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23)) OVER (PARTITION BY snapshot_id, db) AS lo,
               MAX(greatest(h00, h01, h02, h03, h04, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23)) OVER (PARTITION BY snapshot_id, db) AS hi FROM m)
SELECT snapshot_id, db, day,
       CASE WHEN hi = lo THEN 0.0 ELSE (h00 - lo) / (hi - lo) END AS s00,
       CASE WHEN hi = lo THEN 0.0 ELSE (h01 - lo) / (hi - lo) END AS s01,
       CASE WHEN hi = lo THEN 0.0 ELSE (h02 - lo) / (hi - lo) END AS s02,
       CASE WHEN hi = lo THEN 0.0 ELSE (h03 - lo) / (hi - lo) END AS s03,
       CASE WHEN hi = lo THEN 0.0 ELSE (h04 - lo) / (hi - lo) END AS s04,
       CASE WHEN hi = lo THEN 0.0 ELSE (h05 - lo) / (hi - lo) END AS s05,
       CASE WHEN hi = lo THEN 0.0 ELSE (h06 - lo) / (hi - lo) END AS s06,
       CASE WHEN hi = lo THEN 0.0 ELSE (h07 - lo) / (hi - lo) END AS s07,
       CASE WHEN hi = lo THEN 0.0 ELSE (h08 - lo) / (hi - lo) END AS s08,
       CASE WHEN hi = lo THEN 0.0 ELSE (h09 - lo) / (hi - lo) END AS s09,
       CASE WHEN hi = lo THEN 0.0 ELSE (h10 - lo) / (hi - lo) END AS s10,
       CASE WHEN hi = lo THEN 0.0 ELSE (h11 - lo) / (hi - lo) END AS s11,
       CASE WHEN hi = lo THEN 0.0 ELSE (h12 - lo) / (hi - lo) END AS s12,
       CASE WHEN hi = lo THEN 0.0 ELSE (h13 - lo) / (hi - lo) END AS s13,
       CASE WHEN hi = lo THEN 0.0 ELSE (h14 - lo) / (hi - lo) END AS s14,
       CASE WHEN hi = lo THEN 0.0 ELSE (h15 - lo) / (hi - lo) END AS s15,
       CASE WHEN hi = lo THEN 0.0 ELSE (h16 - lo) / (hi - lo) END AS s16,
       CASE WHEN hi = lo THEN 0.0 ELSE (h17 - lo) / (hi - lo) END AS s17,
       CASE WHEN hi = lo THEN 0.0 ELSE (h18 - lo) / (hi - lo) END AS s18,
       CASE WHEN hi = lo THEN 0.0 ELSE (h19 - lo) / (hi - lo) END AS s19,
       CASE WHEN hi = lo THEN 0.0 ELSE (h20 - lo) / (hi - lo) END AS s20,
       CASE WHEN hi = lo THEN 0.0 ELSE (h21 - lo) / (hi - lo) END AS s21,
       CASE WHEN hi = lo THEN 0.0 ELSE (h22 - lo) / (hi - lo) END AS s22,
       CASE WHEN hi = lo THEN 0.0 ELSE (h23 - lo) / (hi - lo) END AS s23
FROM r
