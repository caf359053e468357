SELECT CAST(t AS DOUBLE) AS threshold,
       coalesce((SELECT sum(possible_savings) FROM practice_savings WHERE possible_savings >= t), 0.0) AS total
FROM range(10, 1011, 100) r(t)
