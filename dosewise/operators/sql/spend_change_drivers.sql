WITH spent AS (
  SELECT CAST(month AS DATE) AS month, pct, bnf_code, sum(net_cost) AS c, sum(quantity) AS q FROM prescribing GROUP BY ALL
),
national AS (SELECT month, bnf_code, sum(c) / nullif(sum(q), 0) AS p FROM spent GROUP BY ALL),
neighbours AS (
  SELECT DISTINCT a.month, a.pct, CAST(a.month - INTERVAL 1 MONTH AS DATE) AS before
  FROM spent a JOIN spent b ON b.pct = a.pct AND b.month = a.month - INTERVAL 1 MONTH
),
codes AS (
  SELECT DISTINCT n.month, n.before, n.pct, s.bnf_code FROM neighbours n JOIN spent s ON s.pct = n.pct AND s.month IN (n.month, n.before)
),
sides AS (
  SELECT k.month, k.pct, coalesce(s1.c, 0) AS c1, coalesce(s1.q, 0) AS q1, coalesce(s0.c, 0) AS c0, coalesce(s0.q, 0) AS q0,
         n1.p AS p1, n0.p AS p0
  FROM codes k
  LEFT JOIN spent s1 ON s1.month = k.month AND s1.pct = k.pct AND s1.bnf_code = k.bnf_code
  LEFT JOIN spent s0 ON s0.month = k.before AND s0.pct = k.pct AND s0.bnf_code = k.bnf_code
  LEFT JOIN national n1 ON n1.month = k.month AND n1.bnf_code = k.bnf_code
  LEFT JOIN national n0 ON n0.month = k.before AND n0.bnf_code = k.bnf_code
)
SELECT month, pct, sum(c1) AS cost, sum(c0) AS previous_cost,
       coalesce(sum((p1 - p0) * q0), 0) AS price_effect, coalesce(sum((q1 - q0) * p1) FILTER (p0 IS NOT NULL), 0) AS volume_effect,
       coalesce(sum((c1 - p1 * q1) - (c0 - p0 * q0)), 0) AS local_effect,
       coalesce(sum(c1 - c0) FILTER (p1 IS NULL OR p0 IS NULL), 0) AS range_effect
FROM sides GROUP BY ALL
