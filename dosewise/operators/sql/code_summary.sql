, joined AS (
  SELECT c.bnf_code, p.dmdid, p.display_name, c.product_type, b.apid, v.vppid, v.qtyval,
         f.formcd, vm.pres_statcd, r."desc" AS route, u."desc" AS dose_unit, t.tariff_category,
         s."desc" AS supplier
  FROM products p JOIN coded c ON c.dmdid = p.dmdid JOIN tariff_cat t ON t.dmdid = p.dmdid
  JOIN bridge b ON b.dmdid = p.dmdid JOIN amp a ON a.apid = b.apid
  JOIN (SELECT DISTINCT cd, "desc" FROM lookups WHERE lookup = 'SUPPLIER') s ON s.cd = a.suppcd
  JOIN vmpp v ON v.vpid = a.vpid
  JOIN (SELECT vpid, pres_statcd, unnest(CASE WHEN len(coalesce(ont_formcd, [])) = 0 THEN [NULL]
                                              ELSE ont_formcd END) AS formcd FROM vmp) vm ON vm.vpid = a.vpid
  CROSS JOIN LATERAL (SELECT vm.formcd) f(formcd)
  LEFT JOIN (SELECT DISTINCT cd, "desc" FROM lookups WHERE lookup = 'ONT_FORM_ROUTE') r ON r.cd = f.formcd
  LEFT JOIN (SELECT DISTINCT cd, "desc" FROM lookups WHERE lookup = 'UNIT_OF_MEASURE') u ON u.cd = v.qty_uomcd
  WHERE c.bnf_code IS NOT NULL
),
picked AS (
  SELECT *, row_number() OVER (PARTITION BY bnf_code
                               ORDER BY dmdid, apid, vppid, formcd NULLS LAST) AS rn
  FROM joined
)
SELECT bnf_code, max(CASE WHEN rn = 1 THEN dmdid END) AS dmd_id,
       max(CASE WHEN rn = 1 THEN display_name END) AS name,
       CAST(max(CASE WHEN rn = 1 THEN product_type END) AS INTEGER) AS product_type,
       bool_or(CASE WHEN rn = 1 THEN pres_statcd <> 6 END) AS bioequivalence,
       min(qtyval) AS min_pack_size, count(qtyval) AS pack_size_count,
       max(CASE WHEN rn = 1 THEN route END) AS route,
       max(CASE WHEN rn = 1 THEN dose_unit END) AS dose_unit,
       bool_or(CASE WHEN rn = 1 THEN tariff_category IS NOT NULL END) AS in_tariff,
       max(CASE WHEN rn = 1 THEN supplier END) AS supplier
FROM picked GROUP BY bnf_code
