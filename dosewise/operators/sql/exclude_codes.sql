SELECT area, pct, practice, bnf_code, bnf_name, items, net_cost, actual_cost, quantity,
       CAST(month AS DATE) AS month
FROM prescribing
WHERE length(rtrim(bnf_code)) >= 15
  AND NOT (bnf_code LIKE '0302000C0____BE' OR bnf_code LIKE '0302000C0____BF'
           OR bnf_code LIKE '0302000C0____BH' OR bnf_code LIKE '0302000C0____BG'
           OR bnf_code LIKE '0904010H0%' OR bnf_code LIKE '1311070S0A____AA'
           OR bnf_code LIKE '1311020L0____BS' OR bnf_code LIKE '0301020S0____AA'
           OR bnf_code LIKE '190700000BBCJA0' OR bnf_code LIKE '0604011L0BGAAAH'
           OR bnf_code LIKE '1502010J0____BY' OR bnf_code LIKE '0107010S0AAAGAG'
           OR bnf_code LIKE '060106000BBAAA0' OR bnf_code LIKE '190201000AABJBJ'
           OR bnf_code LIKE '190201000AABKBK' OR bnf_code LIKE '190201000AABLBL'
           OR bnf_code LIKE '190201000AABMBM' OR bnf_code LIKE '190201000AABNBN'
           OR bnf_code LIKE '190202000AAADAD')
