SELECT month, pct, pmean, CAST(dense_rank() OVER (PARTITION BY month ORDER BY pmean) AS INTEGER) AS p_rank
FROM (
  SELECT CAST(month AS DATE) AS month, pct, avg(net_cost / quantity) AS pmean
  FROM prescribing
  WHERE bnf_code LIKE '0601060D0%' AND quantity > 0
    AND practice IN (SELECT code FROM practices WHERE setting = 4)
  GROUP BY 1, 2)
