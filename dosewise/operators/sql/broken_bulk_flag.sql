SELECT p.dmdid,
       CASE WHEN p.product_type = 1 THEN false
            ELSE coalesce(bool_or(pk.reimb_info.bb = 1), false) END AS flag_broken_bulk
FROM products p LEFT JOIN ampp pk ON pk.apid = p.dmdid AND pk.reimb_info IS NOT NULL
GROUP BY p.dmdid, p.product_type
