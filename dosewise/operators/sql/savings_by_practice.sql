SELECT * FROM practice_savings
