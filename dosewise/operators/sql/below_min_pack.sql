, smallest AS (
  SELECT c.bnf_code, CAST(trunc(min(v.qtyval)) AS BIGINT) AS min_pack_size
  FROM products p JOIN coded c ON c.dmdid = p.dmdid JOIN vmpp v ON v.vpid = p.vpid
  WHERE p.product_type <> 1 AND c.bnf_code IS NOT NULL AND v.qtyval IS NOT NULL
  GROUP BY c.bnf_code
),
merged AS (
  SELECT coalesce(a.source_code, p.bnf_code) AS bnf_code, p.quantity
  FROM prescribing p LEFT JOIN accepted a ON p.bnf_code = a.code_to_merge
  WHERE p.month = TIMESTAMP '2016-09-01'
)
SELECT s.bnf_code, s.min_pack_size, count(*) FILTER (WHERE m.quantity < s.min_pack_size) AS rows_below
FROM smallest s JOIN merged m ON m.bnf_code = s.bnf_code
GROUP BY s.bnf_code, s.min_pack_size
