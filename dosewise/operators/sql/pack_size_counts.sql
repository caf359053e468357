, joined AS (
  SELECT p.display_name, p.dmdid, c.bnf_code, v.vppid, v.qtyval, l."desc" AS unit_of_measure
  FROM products p JOIN coded c ON c.dmdid = p.dmdid JOIN vmpp v ON v.vpid = p.dmdid
  JOIN (SELECT DISTINCT cd, "desc" FROM lookups WHERE lookup = 'UNIT_OF_MEASURE') l ON l.cd = v.qty_uomcd
)
SELECT display_name, arg_min(dmdid, (dmdid, vppid)) AS dmdid, arg_min(bnf_code, (dmdid, vppid)) AS bnf_code,
       count(qtyval) AS num_packsizes, count(DISTINCT qtyval) AS distinct_pack_sizes,
       arg_min(unit_of_measure, (dmdid, vppid)) AS unit_of_measure
FROM joined GROUP BY display_name HAVING count(qtyval) = 1
