SELECT * FROM off_rows
