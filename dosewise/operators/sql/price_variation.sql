SELECT bnf_code, bnf_name, sum(quantity) AS quantity, sum(net_cost) AS cost,
       CASE WHEN avg(CASE WHEN quantity > 0 THEN net_cost / quantity END) <> 0
            THEN stddev_pop(CASE WHEN quantity > 0 THEN net_cost / quantity END)
                 / avg(CASE WHEN quantity > 0 THEN net_cost / quantity END) END AS coefficient_of_deviation
FROM off_rows GROUP BY bnf_code, bnf_name HAVING sum(net_cost) > 2000
