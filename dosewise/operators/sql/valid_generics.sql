SELECT * FROM valid_generics
