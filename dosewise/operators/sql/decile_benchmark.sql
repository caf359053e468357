SELECT g AS generic_presentation, lowest_decile FROM bench
