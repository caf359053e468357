, acbs AS (
  SELECT p.dmdid, coalesce(bool_or(pk.prescrib_info.acbs = 1), false) AS acbs
  FROM products p LEFT JOIN bridge b ON b.dmdid = p.dmdid
  LEFT JOIN ampp pk ON pk.apid = b.apid AND pk.prescrib_info IS NOT NULL
  GROUP BY p.dmdid
)
SELECT p.dmdid,
       coalesce(p.product_type <> 1 AND a.suppcd = 21014611000001102 AND a.avail_restrictcd IS NOT NULL
                AND a.avail_restrictcd <> 9 AND f.acbs, false) AS assort_flav
FROM products p LEFT JOIN amp a ON a.apid = p.dmdid JOIN acbs f ON f.dmdid = p.dmdid
