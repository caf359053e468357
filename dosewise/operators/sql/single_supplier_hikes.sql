, single AS (
  SELECT c.bnf_code FROM coded c JOIN bridge b ON b.dmdid = c.dmdid JOIN amp a ON a.apid = b.apid
  WHERE c.bnf_code IS NOT NULL GROUP BY c.bnf_code HAVING count(DISTINCT a.suppcd) = 1
),
monthly AS (
  SELECT bnf_code, CAST(month AS DATE) AS month,
         CASE WHEN sum(quantity) <> 0 THEN sum(net_cost) / sum(quantity) END AS price
  FROM prescribing WHERE bnf_code IN (SELECT bnf_code FROM single) GROUP BY 1, 2
)
SELECT cur.bnf_code, cur.month, prev.price AS previous_price, cur.price
FROM monthly cur JOIN monthly prev
  ON prev.bnf_code = cur.bnf_code AND CAST(prev.month + INTERVAL 1 MONTH AS DATE) = cur.month
WHERE prev.price > 0 AND cur.price > 4.0 * prev.price
