-- The years of the slice that have a population.
SELECT * FROM series_population_slice WHERE population IS NOT NULL
