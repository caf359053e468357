-- Per month, buyer group and code to leave: the cheapest equivalent and the saving, floored per practice.
, switchable AS (SELECT * FROM classified WHERE reason IS NULL AND quantity > 0),
code_prices AS (
  SELECT month, g, stored_code, sum(net_cost) / sum(quantity) AS price FROM switchable GROUP BY ALL
),
cheapest AS (
  SELECT month, g, stored_code AS to_code, price FROM code_prices
  QUALIFY row_number() OVER (PARTITION BY month, g ORDER BY price, stored_code) = 1
),
practice_switches AS (
  SELECT s.month, s.practice, s.pct, s.g, s.stored_code AS from_code, c.to_code, sum(s.quantity) AS quantity,
         greatest(sum(s.net_cost) - sum(s.quantity) * any_value(c.price), 0) AS saving
  FROM switchable s JOIN cheapest c ON c.month = s.month AND c.g = s.g
  WHERE s.stored_code <> c.to_code
  GROUP BY s.month, s.practice, s.pct, s.g, s.stored_code, c.to_code
),
switches AS (
  SELECT month, pct, from_code, to_code, g AS bnf_code, sum(quantity) AS quantity, sum(saving) AS possible_savings
  FROM practice_switches GROUP BY ALL HAVING sum(saving) >= 0.01
)
