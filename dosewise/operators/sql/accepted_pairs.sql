-- Accepted merge pairs: approved rows ('Y' exactly) that are the first approved
-- row for both of their stripped codes.
WITH approved AS (
  SELECT row_id,
         regexp_replace(source_code, '^\s+|\s+$', '', 'g') AS source_code,
         regexp_replace(code_to_merge, '^\s+|\s+$', '', 'g') AS code_to_merge
  FROM substitutions
  WHERE really_equivalent = 'Y'
),
first_seen AS (
  SELECT code, min(row_id) AS first_row
  FROM (SELECT row_id, source_code AS code FROM approved
        UNION ALL SELECT row_id, code_to_merge FROM approved)
  GROUP BY code
),
accepted AS (
  SELECT a.row_id, a.source_code, a.code_to_merge
  FROM approved a
  JOIN first_seen s ON s.code = a.source_code AND s.first_row = a.row_id
  JOIN first_seen t ON t.code = a.code_to_merge AND t.first_row = a.row_id
)
