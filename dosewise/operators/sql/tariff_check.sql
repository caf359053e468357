WITH listings AS (
  SELECT t.bnf_code, min(t.price_pence / 100.0 / v.qtyval) AS tariff_low, max(t.price_pence / 100.0 / v.qtyval) AS tariff_high
  FROM tariff t JOIN vmpp v ON v.vppid = t.vppid WHERE t.price_pence > 0 AND v.qtyval > 0 GROUP BY t.bnf_code
),
charged AS (
  SELECT CAST(month AS DATE) AS month, bnf_code, sum(net_cost) AS net_cost, quantile_cont(net_cost / quantity, 0.5) AS median_price
  FROM prescribing WHERE quantity > 0 GROUP BY ALL
)
SELECT c.month, c.bnf_code, c.net_cost, c.median_price, l.tariff_low, l.tariff_high,
       CASE WHEN median_price > tariff_high THEN median_price / tariff_high - 1
            WHEN median_price < tariff_low THEN median_price / tariff_low - 1 ELSE 0 END AS gap
FROM charged c JOIN listings l ON l.bnf_code = c.bnf_code
