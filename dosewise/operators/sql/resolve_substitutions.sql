SELECT row_id, source_code, code_to_merge FROM accepted
