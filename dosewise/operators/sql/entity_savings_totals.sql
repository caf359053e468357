SELECT pct AS entity, count(*) AS row_count, sum(possible_savings) AS possible_savings FROM report GROUP BY pct
