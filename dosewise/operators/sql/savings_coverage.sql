, with_price AS (SELECT DISTINCT month, g FROM classified WHERE reason IS NULL AND quantity <> 0)
SELECT c.month, c.pct, coalesce(c.reason, CASE WHEN w.g IS NULL THEN 'no benchmark' ELSE 'covered' END) AS reason,
       count(*) AS row_count, sum(c.net_cost) AS net_cost
FROM classified c LEFT JOIN with_price w ON w.month = c.month AND w.g = c.g
GROUP BY ALL
