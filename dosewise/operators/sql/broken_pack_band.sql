SELECT practice, bnf_code, quantity, actual_cost, premium_paid, broken_amount, premium_per_broken
FROM (
WITH m AS (SELECT * FROM prescribing WHERE month = TIMESTAMP '2016-09-01'),
opt AS (SELECT bnf_code, avg(actual_cost / quantity) AS optimum_price_per_dose
        FROM m WHERE quantity > 0 AND quantity % 30 = 0 GROUP BY bnf_code),
p AS (
  SELECT m.practice, m.bnf_code, m.quantity, m.actual_cost, o.optimum_price_per_dose,
         m.quantity * o.optimum_price_per_dose AS should_have_paid,
         m.actual_cost - m.quantity * o.optimum_price_per_dose AS premium_paid,
         m.quantity % 30 AS broken_amount
  FROM m LEFT JOIN opt o ON o.bnf_code = m.bnf_code)
SELECT *, CASE WHEN optimum_price_per_dose IS NULL THEN NULL
               WHEN premium_paid > 0 AND broken_amount > 0 THEN premium_paid / broken_amount
               ELSE 0.0 END AS premium_per_broken
FROM p
) WHERE premium_per_broken > 0 AND quantity > 0 AND quantity < 30
