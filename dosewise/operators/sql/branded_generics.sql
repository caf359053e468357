SELECT dmdid, CAST(product_type AS INTEGER) AS product_type FROM typed
