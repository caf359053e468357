SELECT bnf_code, pct, bnf_presentation, possible_savings FROM report
WHERE bnf_presentation IN (SELECT bnf_presentation FROM report WHERE bnf_presentation IS NOT NULL
                           GROUP BY bnf_presentation HAVING count(*) = 1)
