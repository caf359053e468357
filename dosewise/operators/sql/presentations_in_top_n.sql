SELECT bnf_code, sum(possible_savings) AS possible_savings FROM top_rows
GROUP BY bnf_code HAVING sum(possible_savings) > 0
