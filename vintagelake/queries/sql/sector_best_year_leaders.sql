-- The three highest best years of each sector and duration.
SELECT sector_code, duration_code,
       (row_number() OVER (peers ORDER BY best_year_value DESC, series_id))::INTEGER AS position,
       best.*,
       count(*) OVER peers AS group_size
FROM series_best_year AS best
JOIN curate_series USING (series_id)
WHERE duration_code IS NOT NULL
WINDOW peers AS (PARTITION BY sector_code, duration_code)
QUALIFY position <= 3
