, code_prices AS (
  SELECT g, bnf_code, CASE WHEN sum(quantity) <> 0 THEN sum(cost) / sum(quantity) END AS price
  FROM rows GROUP BY g, bnf_code
)
SELECT g AS generic_presentation, first_code AS cheapest_code, first_price AS cheapest_price, code_count
FROM (
  SELECT g, count(*) OVER (PARTITION BY g) AS code_count,
         first_value(bnf_code) OVER w AS first_code, first_value(price) OVER w AS first_price,
         row_number() OVER w AS rn, count(price) OVER (PARTITION BY g) AS priced
  FROM code_prices
  WINDOW w AS (PARTITION BY g ORDER BY price ASC NULLS LAST, bnf_code)
)
WHERE rn = 1 AND priced > 0
