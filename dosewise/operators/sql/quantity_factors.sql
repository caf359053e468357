WITH q AS (SELECT DISTINCT quantity AS n FROM prescribing WHERE quantity >= 1),
d AS (SELECT n, i FROM q, generate_series(1, least(CAST(floor(sqrt(n)) AS BIGINT), 70)) t(i) WHERE n % i = 0)
SELECT n AS quantity, i AS factor FROM d
UNION
SELECT n, n // i FROM d WHERE n // i <= 5000
