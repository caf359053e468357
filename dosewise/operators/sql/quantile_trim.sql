SELECT entity, possible_savings FROM top10
WHERE possible_savings < (SELECT quantile_cont(possible_savings, 0.95) FROM top10)
