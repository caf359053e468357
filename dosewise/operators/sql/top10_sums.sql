, top10 AS (
  SELECT entity, sum(possible_savings) AS possible_savings FROM (
    SELECT practice AS entity, possible_savings,
           row_number() OVER (PARTITION BY practice ORDER BY possible_savings DESC, bnf_code, pct) AS rn
    FROM practice_savings)
  WHERE rn <= 10 GROUP BY entity
)
