SELECT p.dmdid, CAST(coalesce(v.control_info.catcd, 0) AS INTEGER) AS catcd
FROM products p LEFT JOIN vmp v ON v.vpid = p.vpid
