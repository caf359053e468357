-- Per month and generic code: 10th percentile of practices' mean row prices.
, month_means AS (
  SELECT month, practice, g, avg(net_cost / quantity) AS mean_price
  FROM classified WHERE reason IS NULL AND quantity <> 0 GROUP BY ALL
),
month_bench AS (SELECT month, g, quantile_cont(mean_price, 0.1) AS lowest_decile FROM month_means GROUP BY ALL)
