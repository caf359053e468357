WITH rows_q AS (SELECT row_number() OVER () AS rid, bnf_code, quantity AS n FROM prescribing
                WHERE month = TIMESTAMP '2016-09-01' AND quantity >= 1),
d AS (SELECT rid, bnf_code, n, i FROM rows_q, generate_series(1, least(CAST(floor(sqrt(n)) AS BIGINT), 70)) t(i)
      WHERE n % i = 0),
f AS (SELECT rid, bnf_code, i AS factor FROM d
      UNION SELECT rid, bnf_code, n // i FROM d WHERE n // i <= 5000),
c AS (SELECT bnf_code, factor, count(*) AS count FROM f GROUP BY bnf_code, factor)
SELECT bnf_code, factor, count, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY bnf_code ORDER BY count DESC, factor) AS rank FROM c)
WHERE rank <= 10
