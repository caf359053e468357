-- Every row of every month with its stored and its merged code, the generic code g,
-- and the first rule that keeps it out of price comparison.
, merged_rows AS (
  SELECT CAST(p.month AS DATE) AS month, p.practice, p.pct, p.bnf_code AS stored_code,
         coalesce(a.source_code, p.bnf_code) AS code, p.net_cost, p.quantity
  FROM prescribing p LEFT JOIN accepted a ON p.bnf_code = a.code_to_merge
),
generic_rows AS (
  SELECT *, CASE WHEN length(rtrim(code)) = 15 AND (substr(code, 14, 2) <> 'A0' OR substr(code, 1, 9) IN ('0601060U0', '0601060D0'))
                 THEN substr(code, 1, 9) || 'AA' || substr(code, 14, 2) || substr(code, 14, 2) END AS g
  FROM merged_rows
),
classified AS (
  SELECT *, CASE
    WHEN practice NOT IN (SELECT code FROM practices WHERE setting = 4) THEN 'practice'
    WHEN length(rtrim(code)) < 15 THEN 'short code'
    WHEN code LIKE '0302000C0____BE' OR code LIKE '0302000C0____BF'
      OR code LIKE '0302000C0____BH' OR code LIKE '0302000C0____BG'
      OR code LIKE '0904010H0%' OR code LIKE '1311070S0A____AA'
      OR code LIKE '1311020L0____BS' OR code LIKE '0301020S0____AA'
      OR code LIKE '190700000BBCJA0' OR code LIKE '0604011L0BGAAAH'
      OR code LIKE '1502010J0____BY' OR code LIKE '0107010S0AAAGAG'
      OR code LIKE '060106000BBAAA0' OR code LIKE '190201000AABJBJ'
      OR code LIKE '190201000AABKBK' OR code LIKE '190201000AABLBL'
      OR code LIKE '190201000AABMBM' OR code LIKE '190201000AABNBN'
      OR code LIKE '190202000AAADAD' THEN 'excluded'
    WHEN g IS NULL THEN 'no equivalent' END AS reason
  FROM generic_rows
)
