, off_tariff_codes AS (
  SELECT DISTINCT c.bnf_code FROM coded c
  JOIN tariff_cat t ON t.dmdid = c.dmdid
  JOIN availability a ON a.dmdid = c.dmdid
  WHERE c.bnf_code IS NOT NULL AND t.tariff_category IS NULL AND a.avail_restrictcd = 1
),
off_rows AS (
  SELECT area, pct, practice, bnf_code, bnf_name, items, net_cost, actual_cost, quantity,
         CAST(month AS DATE) AS month
  FROM prescribing
  WHERE month = TIMESTAMP '2016-09-01' AND bnf_code LIKE '_________AA%' AND bnf_code NOT LIKE '19%'
    AND bnf_code IN (SELECT bnf_code FROM off_tariff_codes)
)
