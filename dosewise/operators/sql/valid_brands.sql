SELECT * FROM valid_brands
