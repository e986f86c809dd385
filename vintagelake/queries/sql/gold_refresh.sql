-- The control totals of the four gold tables.
SELECT 'national_population_yearly' AS table_name, count(*) AS row_count,
       NULL::BIGINT AS series_count, min(year) AS first_year, max(year) AS last_year,
       sum(population)::DOUBLE AS total
FROM national_population_yearly
UNION ALL
SELECT 'series_yearly_stats', count(*), count(DISTINCT series_id),
       min(year), max(year), sum(annual_value)
FROM series_yearly_stats
UNION ALL
SELECT 'series_best_year', count(*), count(DISTINCT series_id),
       min(best_year), max(best_year), sum(best_year_value)
FROM series_best_year
UNION ALL
SELECT 'population_analysis', count(*), count(DISTINCT series_id), min(year), max(year), sum(value)
FROM population_analysis
