, code_products AS (
  SELECT c.bnf_code AS code, min(p.vpid) AS vpid FROM coded c JOIN products p ON p.dmdid = c.dmdid
  WHERE c.bnf_code IS NOT NULL GROUP BY c.bnf_code
),
uncoded AS (
  SELECT r.*, k.vpid, CASE WHEN quantity <> 0 THEN net_cost / quantity END AS price
  FROM classified r JOIN code_products k ON k.code = r.code
  WHERE r.month = DATE '2016-09-01' AND r.reason = 'no equivalent' AND length(rtrim(r.code)) = 15
),
grouped AS (SELECT vpid, count(DISTINCT code) AS code_count FROM uncoded GROUP BY vpid HAVING count(DISTINCT code) >= 2),
uncoded_means AS (SELECT vpid, practice, avg(price) AS mean_price FROM uncoded GROUP BY ALL),
uncoded_bench AS (
  SELECT vpid, quantile_cont(mean_price, 0.1) AS lowest_decile FROM uncoded_means WHERE mean_price IS NOT NULL GROUP BY vpid
),
uncoded_savings AS (
  SELECT u.vpid, b.lowest_decile, sum(u.quantity) AS quantity,
         greatest(sum(u.net_cost) - sum(u.quantity) * b.lowest_decile, 0) AS saving
  FROM uncoded u JOIN uncoded_bench b ON b.vpid = u.vpid GROUP BY u.vpid, u.practice, u.pct, b.lowest_decile
)
SELECT s.vpid, v.nm AS name, g.code_count, s.lowest_decile, sum(s.quantity) AS quantity, sum(s.saving) AS possible_savings
FROM uncoded_savings s JOIN grouped g ON g.vpid = s.vpid LEFT JOIN vmp v ON v.vpid = s.vpid GROUP BY ALL
