SELECT category AS group_value, sum(possible_savings) AS possible_savings FROM report GROUP BY category
