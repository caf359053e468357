, ccg AS (
  SELECT pct, bnf_code, avg(brand_count) AS avg_brand_count_per_practice, max(category) AS category,
         lowest_decile, sum(quantity) AS quantity, avg(price_per_dose) AS price_per_dose,
         sum(possible_savings) AS possible_savings
  FROM practice_savings GROUP BY pct, bnf_code, lowest_decile
  ORDER BY possible_savings DESC, pct, bnf_code LIMIT 1000
),
names AS (
  SELECT presentation_code AS bnf_code, presentation, chemical FROM bnf
  UNION ALL SELECT '0601060D0AAA0A0', 'Glucose Blood Testing Reagents', 'Glucose Blood Testing Reagents'
  UNION ALL SELECT '0601060U0AAA0A0', 'Urine Testing Reagents', 'Urine Testing Reagents'
),
swaps AS (
  SELECT source_code AS bnf_code, string_agg(label, '; ' ORDER BY label) AS formulation_swap
  FROM (SELECT DISTINCT regexp_replace(source_code, '^\s+|\s+$', '', 'g') AS source_code,
               formulation || ' / ' || alternative_formulation AS label
        FROM substitutions WHERE really_equivalent = 'Y'
          AND formulation IS NOT NULL AND alternative_formulation IS NOT NULL)
  GROUP BY source_code
),
report AS (
  SELECT c.bnf_code, n.presentation AS bnf_presentation, n.chemical AS bnf_chemical,
         CAST(NULL AS VARCHAR) AS practice, c.pct, coalesce(c.category, 'NP8') AS category,
         c.avg_brand_count_per_practice, c.lowest_decile, c.quantity, c.price_per_dose, c.possible_savings,
         s.formulation_swap
  FROM ccg c LEFT JOIN names n ON n.bnf_code = c.bnf_code LEFT JOIN swaps s ON s.bnf_code = c.bnf_code
)
