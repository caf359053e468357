SELECT c.dmdid, c.bnf_code, p.display_name, l."desc" AS route
FROM products p JOIN coded c ON c.dmdid = p.dmdid
JOIN (SELECT vpid, unnest(ont_formcd) AS cd FROM vmp) f ON f.vpid = p.vpid
JOIN (SELECT DISTINCT cd, "desc" FROM lookups WHERE lookup = 'ONT_FORM_ROUTE') l ON l.cd = f.cd
