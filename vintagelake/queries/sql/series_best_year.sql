-- Each series' greatest yearly total, the later year winning a tie.
SELECT series_id, series_label, year AS best_year, annual_value AS best_year_value, quarter_count
FROM series_yearly_stats
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY annual_value DESC, year DESC) = 1
