SELECT bnf_code,
       CASE WHEN length(rtrim(bnf_code)) = 15
                 AND (substr(bnf_code, 14, 2) <> 'A0' OR substr(bnf_code, 1, 9) IN ('0601060U0', '0601060D0'))
            THEN substr(bnf_code, 1, 9) || 'AA' || substr(bnf_code, 14, 2) || substr(bnf_code, 14, 2)
       END AS generic_presentation
FROM (SELECT DISTINCT bnf_code FROM prescribing)
