SELECT CAST(month AS DATE) AS month, pct, count(*) AS pcount, avg(net_cost / quantity) AS pmean,
       quantile_cont(net_cost / quantity, 0.5) AS p50th
FROM prescribing
WHERE bnf_code LIKE '0601060D0%' AND quantity > 0
  AND practice IN (SELECT code FROM practices WHERE setting = 4)
GROUP BY 1, 2
