-- Log switches per database and day in 24 hourly counts over 40 days;
-- every history row pairs with every databases row of its snapshot and db.
WITH a AS (SELECT snapshot_id, db, MAX(as_of) AS as_of FROM databases GROUP BY ALL)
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
GROUP BY ALL
