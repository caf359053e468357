SELECT dmdid, CAST(product_type AS INTEGER) AS product_type, bnf_code FROM coded
