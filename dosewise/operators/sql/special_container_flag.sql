SELECT p.dmdid, coalesce(bool_or(pk.reimb_info.spec_contcd = 1), false) AS flag_special_containers
FROM products p
LEFT JOIN bridge b ON b.dmdid = p.dmdid
LEFT JOIN ampp pk ON pk.apid = b.apid AND pk.reimb_info IS NOT NULL
GROUP BY p.dmdid
