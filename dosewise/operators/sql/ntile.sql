, trimmed AS (
  SELECT * FROM (
    SELECT *, ntile(100) OVER (ORDER BY net_cost / quantity, bnf_code, bnf_name NULLS FIRST, quantity, net_cost) AS nt
    FROM off_rows WHERE quantity > 0)
  WHERE nt <= 95
)
