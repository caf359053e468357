-- Rows of 2016-09 taking part in price comparison: codes merged, standard
-- practices only, excluded codes dropped, generic code g attached.
, merged AS (
  SELECT p.practice, p.pct, coalesce(a.source_code, p.bnf_code) AS bnf_code,
         CAST(p.month AS DATE) AS month, p.actual_cost, p.net_cost, p.quantity
  FROM prescribing p LEFT JOIN accepted a ON p.bnf_code = a.code_to_merge
  WHERE p.month = TIMESTAMP '2016-09-01'
),
coded AS (
  SELECT m.*,
         CASE WHEN length(rtrim(bnf_code)) = 15
                   AND (substr(bnf_code, 14, 2) <> 'A0'
                        OR substr(bnf_code, 1, 9) IN ('0601060U0', '0601060D0'))
              THEN substr(bnf_code, 1, 9) || 'AA' || substr(bnf_code, 14, 2) || substr(bnf_code, 14, 2)
         END AS g
  FROM merged m
  WHERE practice IN (SELECT code FROM practices WHERE setting = 4)
    AND length(rtrim(bnf_code)) >= 15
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
),
rows AS (
  SELECT practice, pct, bnf_code, g, net_cost AS cost, quantity,
         CASE WHEN quantity <> 0 THEN net_cost / quantity END AS price
  FROM coded WHERE g IS NOT NULL
)
