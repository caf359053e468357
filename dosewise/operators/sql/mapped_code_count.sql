SELECT count(DISTINCT bnf_code) AS mapped_codes FROM coded
