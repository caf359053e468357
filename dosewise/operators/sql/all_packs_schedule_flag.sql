SELECT p.dmdid,
       CASE WHEN p.product_type = 1 THEN false
            ELSE coalesce(bool_or(pk.prescrib_info.sched_1 = 1), false)
                 AND NOT coalesce(bool_or(pk.prescrib_info.sched_1 IS NOT NULL AND pk.prescrib_info.sched_1 <> 1), false)
       END AS sched_1
FROM products p LEFT JOIN ampp pk ON pk.apid = p.dmdid AND pk.prescrib_info IS NOT NULL
GROUP BY p.dmdid, p.product_type
