SELECT p.dmdid,
       (p.product_type = 1 AND p.pres_statcd = 6
        AND EXISTS (SELECT 1 FROM vmpp WHERE vmpp.vpid = p.dmdid)) AS flag_non_bioequivalence
FROM products p
