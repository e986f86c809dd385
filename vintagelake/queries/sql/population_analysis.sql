-- The current quarters beside the national population.
SELECT series_id, year, period, value, population
FROM current_quarters
LEFT JOIN national_population_yearly USING (year)
