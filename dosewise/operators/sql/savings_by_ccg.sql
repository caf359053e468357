SELECT pct, bnf_code, avg(brand_count) AS avg_brand_count_per_practice, max(category) AS category,
       lowest_decile, sum(quantity) AS quantity, avg(price_per_dose) AS price_per_dose,
       sum(possible_savings) AS possible_savings
FROM practice_savings GROUP BY pct, bnf_code, lowest_decile
