, top_rows AS (
  SELECT practice AS entity, bnf_code, possible_savings,
         row_number() OVER (PARTITION BY practice ORDER BY possible_savings DESC, bnf_code, pct) AS row_number
  FROM practice_savings
  QUALIFY row_number <= 3
)
