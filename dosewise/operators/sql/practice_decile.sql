-- Per generic code: 10th percentile (linear) of practices' mean row prices.
, practice_means AS (
  SELECT practice, g, avg(price) AS mean_price FROM rows GROUP BY practice, g
),
bench AS (
  SELECT g, quantile_cont(mean_price, 0.1) AS lowest_decile
  FROM practice_means WHERE mean_price IS NOT NULL GROUP BY g
)
