-- The ten highest best years.
SELECT (row_number() OVER (ORDER BY best_year_value DESC, series_id))::INTEGER AS position, *
FROM series_best_year
QUALIFY position <= 10
