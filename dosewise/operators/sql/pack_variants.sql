SELECT b.dmdid, b.apid, pk.appid, c.bnf_code, a."desc" AS amp_desc, v.qtyval, l."desc" AS unit_of_measure
FROM bridge b JOIN amp a ON a.apid = b.apid JOIN ampp pk ON pk.apid = b.apid
JOIN vmpp v ON v.vppid = pk.vppid
JOIN (SELECT DISTINCT cd, "desc" FROM lookups WHERE lookup = 'UNIT_OF_MEASURE') l ON l.cd = v.qty_uomcd
JOIN coded c ON c.dmdid = b.dmdid
