-- The first buyer group with savings, against a benchmark from its own practices only.
, entity_rows AS (
  SELECT * FROM rows
  WHERE pct = (SELECT min(pct) FROM rows WHERE g IN (SELECT g FROM rows WHERE price IS NOT NULL))
),
entity_means AS (SELECT practice, g, avg(price) AS mean_price FROM entity_rows GROUP BY practice, g),
entity_bench AS (
  SELECT g, quantile_cont(mean_price, 0.1) AS lowest_decile
  FROM entity_means WHERE mean_price IS NOT NULL GROUP BY g
),
entity_tariff AS (SELECT bnf_code, max(category) AS category FROM tariff GROUP BY bnf_code),
entity_practices AS (
  SELECT r.practice, r.pct, r.g AS bnf_code, count(DISTINCT r.bnf_code) AS brand_count,
         max(t.category) AS category, b.lowest_decile, sum(r.quantity) AS quantity,
         CASE WHEN sum(r.quantity) <> 0 THEN sum(r.cost) / sum(r.quantity) END AS price_per_dose,
         greatest(sum(r.cost) - sum(r.quantity) * b.lowest_decile, 0) AS possible_savings
  FROM entity_rows r JOIN entity_bench b ON b.g = r.g
  LEFT JOIN entity_tariff t ON t.bnf_code = r.bnf_code
  GROUP BY r.practice, r.pct, r.g, b.lowest_decile
)
SELECT CAST(NULL AS VARCHAR) AS practice, pct, bnf_code, max(category) AS category, lowest_decile,
       sum(quantity) AS quantity, avg(price_per_dose) AS price_per_dose, sum(possible_savings) AS possible_savings
FROM entity_practices GROUP BY pct, bnf_code, lowest_decile
