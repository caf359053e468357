SELECT bnf_code, bnf_name, quantity, net_cost, CAST(nt AS INTEGER) AS ntile FROM trimmed
