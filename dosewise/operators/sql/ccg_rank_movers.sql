SELECT pct, n, slope, intercept, ssr, direction, CAST(abs(trunc(slope * n - 1)) AS BIGINT) AS size FROM (
  SELECT *, CASE WHEN slope > 4 THEN 'dropped' WHEN slope < -1.3 THEN 'improved' END AS direction
  FROM (
WITH prices AS (
  SELECT CAST(month AS DATE) AS month, pct, avg(net_cost / quantity) AS pmean
  FROM prescribing
  WHERE bnf_code LIKE '0601060D0%' AND quantity > 0
    AND practice IN (SELECT code FROM practices WHERE setting = 4)
  GROUP BY 1, 2),
ranks AS (SELECT month, pct, dense_rank() OVER (PARTITION BY month ORDER BY pmean) AS y FROM prices),
series AS (SELECT pct, y, row_number() OVER (PARTITION BY pct ORDER BY month) - 1 AS x FROM ranks)
SELECT pct, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       greatest(regr_syy(y, x) - regr_sxy(y, x) * regr_sxy(y, x) / regr_sxx(y, x), 0) AS ssr
FROM series GROUP BY pct HAVING count(*) >= 3
  ))
WHERE ssr < 10000 AND direction IS NOT NULL
