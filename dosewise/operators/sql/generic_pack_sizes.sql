SELECT c.dmdid, c.bnf_code, p.display_name, v.vppid, v.qtyval, l."desc" AS unit_of_measure
FROM products p JOIN coded c ON c.dmdid = p.dmdid
JOIN vmpp v ON v.vpid = p.dmdid
JOIN (SELECT DISTINCT cd, "desc" FROM lookups WHERE lookup = 'UNIT_OF_MEASURE') l ON l.cd = v.qty_uomcd
