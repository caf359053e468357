WITH m AS (SELECT * FROM prescribing WHERE month = TIMESTAMP '2016-09-01'),
opt AS (SELECT bnf_code, 30 * avg(actual_cost / quantity) AS pack_price
        FROM m WHERE quantity > 0 AND quantity % 30 = 0 GROUP BY bnf_code),
r AS (SELECT m.*, o.pack_price,
             CASE WHEN m.quantity <> 0 AND o.pack_price <> 0 THEN (m.actual_cost / m.quantity) / o.pack_price END AS ratio
      FROM m LEFT JOIN opt o ON o.bnf_code = m.bnf_code)
SELECT practice, bnf_code, items, quantity, actual_cost, items = quantity AS items_equal_quantity,
       quantity = 1 AS quantity_one,
       CASE WHEN ratio IS NOT NULL THEN round(ratio) >= 1 AND abs(ratio - round(ratio)) <= 0.05 END AS near_pack_multiple
FROM r
