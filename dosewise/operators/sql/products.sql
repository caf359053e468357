-- Valid products: generics and supplier products passing the validity rules.
WITH valid_brands AS (
  SELECT apid AS dmdid, vpid, "desc" AS display_name, ema, 1 AS pres_statcd,
         CAST(avail_restrictcd AS INTEGER) AS avail_restrictcd, 2 AS product_type, 0 AS non_availcd,
         2 AS concept_class, ap_info.prod_order_no AS prod_order_no
  FROM amp
  WHERE vpid IN (SELECT vpid FROM vmp) AND invalid IS NULL
    AND (combprodcd IS NULL OR combprodcd = 1) AND (parallel_import IS NULL OR parallel_import = 0)
),
valid_generics AS (
  SELECT vpid AS dmdid, vpid, nm AS display_name, '0' AS ema, CAST(pres_statcd AS INTEGER) AS pres_statcd,
         CAST(NULL AS INTEGER) AS avail_restrictcd, 1 AS product_type,
         CAST(non_availcd AS INTEGER) AS non_availcd, 1 AS concept_class,
         CAST(NULL AS VARCHAR) AS prod_order_no
  FROM vmp WHERE invalid IS NULL AND (combprodcd IS NULL OR combprodcd = 1)
),
products AS (SELECT * FROM valid_generics UNION ALL SELECT * FROM valid_brands),
bridge AS (
  SELECT DISTINCT p.dmdid, a.apid FROM products p JOIN amp a ON a.apid = p.dmdid OR a.vpid = p.dmdid
),
typed AS (
  SELECT p.dmdid,
         CASE WHEN p.product_type = 1 THEN 1
              WHEN EXISTS (SELECT 1 FROM amp a JOIN vmp v ON v.vpid = a.vpid
                           WHERE a.apid = p.dmdid AND a.nm = v.nm) THEN 3 ELSE 2 END AS product_type
  FROM products p
),
last_code AS (
  SELECT dmdid, bnf_code FROM (
    SELECT dmdid, bnf_code, row_number() OVER (PARTITION BY dmdid ORDER BY row_id DESC) AS rn FROM crosswalk)
  WHERE rn = 1
),
coded AS (
  SELECT t.dmdid, t.product_type, c.bnf_code FROM typed t LEFT JOIN last_code c ON c.dmdid = t.dmdid
),
availability AS (
  SELECT p.dmdid,
         CAST(coalesce(CASE WHEN p.product_type = 1 THEN
                  coalesce((SELECT max(1) FROM amp a WHERE a.vpid = p.dmdid AND a.avail_restrictcd = 1),
                           (SELECT min(avail_restrictcd) FROM amp a WHERE a.vpid = p.dmdid
                              AND a.avail_restrictcd NOT IN (1, 9)))
                ELSE (SELECT avail_restrictcd FROM amp a WHERE a.apid = p.dmdid) END, 9) AS INTEGER)
           AS avail_restrictcd
  FROM products p
),
tariff_cat AS (
  SELECT p.dmdid, CAST((SELECT min(dtinfo.pay_catcd) FROM vmpp WHERE vmpp.vpid = p.vpid) AS INTEGER)
           AS tariff_category
  FROM products p
)
