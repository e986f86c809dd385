-- The national population from 2013 to 2018.
SELECT min(year) AS start_year,
       max(year) AS end_year,
       count(*) AS number_of_years,
       avg(population) AS mean_population,
       stddev_samp(population) AS stddev_population
FROM national_population_yearly
WHERE year BETWEEN 2013 AND 2018
