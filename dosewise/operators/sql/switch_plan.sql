SELECT s.pct, s.from_code, f.presentation AS from_name, s.to_code, t.presentation AS to_name, s.bnf_code, s.quantity,
       s.possible_savings
FROM switches s LEFT JOIN bnf f ON f.presentation_code = s.from_code LEFT JOIN bnf t ON t.presentation_code = s.to_code
WHERE s.month = DATE '2016-09-01'
