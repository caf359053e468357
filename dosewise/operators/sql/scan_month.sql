SELECT area, pct, practice, bnf_code, bnf_name, items, net_cost, actual_cost, quantity,
       CAST(month AS DATE) AS month
FROM prescribing WHERE month = TIMESTAMP '2016-09-01'
