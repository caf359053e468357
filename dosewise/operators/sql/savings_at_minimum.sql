SELECT bnf_code, sum(possible_savings) AS top_savings_sum FROM practice_savings
WHERE possible_savings >= 1000 GROUP BY bnf_code
