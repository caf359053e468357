SELECT bnf_code, dmdid, display_name FROM (
  SELECT c.bnf_code, c.dmdid, p.display_name,
         row_number() OVER (PARTITION BY c.bnf_code ORDER BY c.dmdid) AS rn
  FROM coded c JOIN products p ON p.dmdid = c.dmdid
  JOIN tariff_cat t ON t.dmdid = c.dmdid JOIN availability a ON a.dmdid = c.dmdid
  WHERE c.bnf_code IS NOT NULL AND t.tariff_category IS NULL AND a.avail_restrictcd = 1)
WHERE rn = 1
