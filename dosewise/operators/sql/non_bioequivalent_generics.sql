SELECT p.dmdid, v.vppid, c.bnf_code, p.display_name
FROM products p JOIN coded c ON c.dmdid = p.dmdid JOIN vmpp v ON v.vpid = p.dmdid
WHERE p.dmdid IN (SELECT vpid FROM vmp WHERE pres_statcd = 6)
