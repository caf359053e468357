-- Floored savings per (practice, pct, generic code) at the benchmark.
, tariff_max AS (SELECT bnf_code, max(category) AS category FROM tariff GROUP BY bnf_code),
practice_savings AS (
  SELECT r.practice, r.pct, r.g AS bnf_code, count(DISTINCT r.bnf_code) AS brand_count,
         max(t.category) AS category, b.lowest_decile, sum(r.quantity) AS quantity,
         CASE WHEN sum(r.quantity) <> 0 THEN sum(r.cost) / sum(r.quantity) END AS price_per_dose,
         greatest(sum(r.cost) - sum(r.quantity) * b.lowest_decile, 0) AS possible_savings
  FROM rows r
  JOIN bench b ON b.g = r.g
  LEFT JOIN tariff_max t ON t.bnf_code = r.bnf_code
  GROUP BY r.practice, r.pct, r.g, b.lowest_decile
)
