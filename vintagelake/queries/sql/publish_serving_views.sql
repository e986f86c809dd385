-- The three answers in long form.
SELECT 'v_population_stats' AS view_name, 'all' AS row_key,
       unnest(['start_year', 'end_year', 'number_of_years', 'mean_population',
               'stddev_population']) AS metric,
       unnest([start_year, end_year, number_of_years, mean_population,
               stddev_population]) AS metric_value
FROM population_range_stats
UNION ALL
SELECT 'v_series_best_year', series_id,
       unnest(['best_year', 'best_year_value', 'quarter_count']),
       unnest([best_year, best_year_value, quarter_count])
FROM series_best_year
UNION ALL
SELECT 'v_series_population', year::VARCHAR,
       unnest(['value', 'population']), unnest([value, population])
FROM series_population_slice
