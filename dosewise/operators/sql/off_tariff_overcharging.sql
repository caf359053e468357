, free_codes AS (
  SELECT DISTINCT c.bnf_code FROM coded c JOIN tariff_cat t ON t.dmdid = c.dmdid JOIN availability a ON a.dmdid = c.dmdid
  WHERE c.bnf_code IS NOT NULL AND t.tariff_category IS NULL AND a.avail_restrictcd = 1
),
tiled AS (
  SELECT CAST(month AS DATE) AS month, bnf_code, bnf_name, quantity, net_cost, net_cost / quantity AS price,
         ntile(100) OVER (PARTITION BY month ORDER BY net_cost / quantity, bnf_code, bnf_name NULLS FIRST, quantity, net_cost) AS tile
  FROM prescribing
  WHERE quantity > 0 AND bnf_code LIKE '_________AA%' AND bnf_code NOT LIKE '19%' AND bnf_code IN (SELECT bnf_code FROM free_codes)
),
volatile_names AS (
  SELECT month, bnf_code, bnf_name, sum(net_cost) AS cost FROM tiled WHERE tile <= 95 GROUP BY ALL
  HAVING sum(net_cost) > 2000 AND sum(net_cost) / sum(quantity) < 1 AND stddev_pop(price) / nullif(avg(price), 0) > 0.1
),
screen AS (SELECT month, bnf_code, sum(cost) AS cost FROM volatile_names GROUP BY ALL),
overpaid AS (
  SELECT c.month, c.stored_code, greatest(sum(c.net_cost) - sum(c.quantity) * any_value(b.lowest_decile), 0) AS saving
  FROM classified c JOIN month_bench b ON b.month = c.month AND b.g = c.g
  WHERE c.reason IS NULL GROUP BY c.month, c.practice, c.pct, c.stored_code
),
makers AS (
  SELECT bnf_code, string_agg(name, '; ' ORDER BY name) AS suppliers FROM (
    SELECT DISTINCT c.bnf_code, l."desc" AS name
    FROM coded c JOIN products p ON p.dmdid = c.dmdid JOIN amp a ON a.vpid = p.vpid
    JOIN lookups l ON l.lookup = 'SUPPLIER' AND l.cd = a.suppcd)
  GROUP BY bnf_code
)
SELECT s.month, s.bnf_code, s.cost, coalesce((SELECT sum(saving) FROM overpaid o WHERE o.month = s.month AND o.stored_code = s.bnf_code), 0)
         AS possible_savings, m.suppliers
FROM screen s LEFT JOIN makers m ON m.bnf_code = s.bnf_code
