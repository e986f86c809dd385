-- The series that are observed, described and answered for.
SELECT count(o.series_id) AS observed_series,
       (SELECT count(DISTINCT series_id) FROM current_quarters) AS quarterly_series,
       (SELECT count(*) FROM series_best_year) AS result_series,
       count(s.series_id) AS described_series,
       count(*) - count(s.series_id) AS undescribed_series,
       count(*) - count(o.series_id) AS unobserved_series
FROM (SELECT DISTINCT series_id FROM current_observations) AS o
FULL JOIN curate_series AS s ON o.series_id = s.series_id
