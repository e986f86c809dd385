-- The correlation of each series and quarter with the population.
SELECT series_id, period,
       count(*) AS year_count,
       CASE WHEN min(value) < max(value) AND min(population) < max(population)
            THEN corr(value, population) END AS correlation
FROM population_analysis
WHERE population IS NOT NULL
GROUP BY series_id, period
HAVING count(*) >= 3
