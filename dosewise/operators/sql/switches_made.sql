, usable AS (
  SELECT month, pct, g, stored_code, sum(net_cost) AS cost, sum(quantity) AS quantity
  FROM classified WHERE reason IS NULL AND quantity > 0 GROUP BY ALL
),
month_prices AS (SELECT month, g, stored_code, sum(cost) / sum(quantity) AS price FROM usable GROUP BY ALL),
year_before AS (
  SELECT p.month, u.pct, u.g, sum(u.quantity * p.price) / sum(u.quantity) AS mean_price
  FROM usable u JOIN month_prices p
    ON p.month = u.month + INTERVAL 1 YEAR AND p.g = u.g AND p.stored_code = u.stored_code
  GROUP BY ALL
),
this_month AS (
  SELECT u.month, u.pct, u.g, sum(u.quantity) AS quantity, sum(u.quantity * p.price) AS paid
  FROM usable u JOIN month_prices p USING (month, g, stored_code) GROUP BY ALL
)
SELECT t.month, t.pct, t.g AS bnf_code, t.quantity, t.quantity * y.mean_price - t.paid AS achieved_savings
FROM this_month t JOIN year_before y ON y.month = t.month AND y.pct = t.pct AND y.g = t.g
