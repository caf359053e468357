, own_codes AS (
  SELECT *, CASE WHEN length(rtrim(from_code)) = 15 AND (substr(from_code, 14, 2) <> 'A0' OR substr(from_code, 1, 9) IN ('0601060U0', '0601060D0'))
                 THEN substr(from_code, 1, 9) || substr(from_code, 14, 2) END AS from_g,
            CASE WHEN length(rtrim(to_code)) = 15 AND (substr(to_code, 14, 2) <> 'A0' OR substr(to_code, 1, 9) IN ('0601060U0', '0601060D0'))
                 THEN substr(to_code, 1, 9) || substr(to_code, 14, 2) END AS to_g
  FROM switches
)
SELECT month, pct, CASE WHEN bnf_code LIKE '0601060D0%' OR bnf_code LIKE '0601060U0%' THEN 'no official name'
                        WHEN from_g IS DISTINCT FROM to_g THEN 'formulation'
                        WHEN substr(from_code, 10, 2) <> 'AA' THEN 'brand'
                        WHEN from_code IN (SELECT bnf_code FROM tariff) THEN 'tariff price'
                        ELSE 'off tariff' END AS cause,
       count(*) AS switch_count, sum(possible_savings) AS possible_savings
FROM own_codes GROUP BY ALL
