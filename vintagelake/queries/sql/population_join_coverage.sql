-- How many years of each series and quarter have a population.
SELECT series_id, period,
       count(*) AS total_rows,
       count(*) FILTER (population IS NOT NULL) AS population_matches,
       count(*) FILTER (population IS NULL) AS population_missing
FROM population_analysis
GROUP BY series_id, period
