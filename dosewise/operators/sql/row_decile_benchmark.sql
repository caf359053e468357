SELECT g AS generic_presentation, quantile_cont(price, 0.1) AS lowest_decile
FROM rows WHERE price IS NOT NULL GROUP BY g
