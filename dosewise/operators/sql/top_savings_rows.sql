SELECT entity, bnf_code, possible_savings, CAST(row_number AS INTEGER) AS row_number FROM top_rows
