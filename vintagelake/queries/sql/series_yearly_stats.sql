-- The current yearly totals, with the description of their series.
SELECT series_id, series_label, sector_name, measure_text, class_text, year,
       round(sum(value), 6) AS annual_value,
       count(*) AS quarter_count
FROM current_quarters
LEFT JOIN series_enriched USING (series_id)
GROUP BY ALL
