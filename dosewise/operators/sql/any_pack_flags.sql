SELECT p.dmdid,
       coalesce(bool_or(pk.prescrib_info.nurse_f = 1), false) AS nurse_f,
       coalesce(bool_or(pk.prescrib_info.dent_f = 1), false) AS dent_f,
       coalesce(bool_or(pk.prescrib_info.padm = 1), false) AS padm,
       coalesce(bool_or(pk.prescrib_info.acbs = 1), false) AS acbs,
       coalesce(bool_or(pk.prescrib_info.sched_2 = 1), false) AS sched_2,
       coalesce(bool_or(pk.prescrib_info.fp10_mda = 1), false) AS fp10_mda
FROM products p
LEFT JOIN bridge b ON b.dmdid = p.dmdid
LEFT JOIN ampp pk ON pk.apid = b.apid AND pk.prescrib_info IS NOT NULL
GROUP BY p.dmdid
