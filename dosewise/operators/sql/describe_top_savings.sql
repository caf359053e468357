SELECT count(possible_savings) AS count, avg(possible_savings) AS mean, stddev_samp(possible_savings) AS std,
       min(possible_savings) AS min, quantile_cont(possible_savings, 0.25) AS p25,
       quantile_cont(possible_savings, 0.5) AS p50, quantile_cont(possible_savings, 0.75) AS p75,
       max(possible_savings) AS max
FROM top10
