SELECT practice, bnf_code, quantity, actual_cost, actual_cost / quantity AS unit_price
FROM prescribing
WHERE month = TIMESTAMP '2016-09-01' AND quantity > 0 AND actual_cost / quantity > 20
