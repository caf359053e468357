SELECT entity, sum(possible_savings) AS possible_savings FROM top_rows GROUP BY entity
ORDER BY possible_savings DESC, entity LIMIT 5
