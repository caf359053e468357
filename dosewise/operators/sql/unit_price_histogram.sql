, vals AS (SELECT net_cost / quantity AS v FROM merged WHERE bnf_code LIKE '0601060D0%' AND quantity > 0),
b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 20 AS w FROM vals HAVING count(*) > 0),
binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor((v - b.lo) / b.w) AS BIGINT) + 1, 20) END AS bin
  FROM vals, b)
SELECT CAST(s.i AS INTEGER) AS bin, b.lo + (s.i - 1) * b.w AS lower, b.lo + s.i * b.w AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = s.i) AS count
FROM b, range(1, 21) s(i)
