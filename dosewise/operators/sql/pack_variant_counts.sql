SELECT b.dmdid, c.bnf_code, p.display_name, count(v.qtyval) AS num_pack_sizes
FROM bridge b JOIN ampp pk ON pk.apid = b.apid JOIN vmpp v ON v.vppid = pk.vppid
JOIN coded c ON c.dmdid = b.dmdid JOIN products p ON p.dmdid = b.dmdid
GROUP BY b.dmdid, c.bnf_code, p.display_name
