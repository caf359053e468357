SELECT coalesce(sum(possible_savings), 0.0) AS total FROM practice_savings
