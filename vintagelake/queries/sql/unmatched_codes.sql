-- The codes in use that no code list has.
SELECT code_list, code, count(*) AS series_count, min(series_id) AS first_series_id
FROM (
    SELECT series_id,
           unnest(['sector', 'measure', 'class', 'duration', 'seasonal']) AS code_list,
           unnest([sector_code, measure_code, class_code, duration_code, seasonal_code]) AS code
    FROM curate_series
)
ANTI JOIN curate_lookups USING (code_list, code)
WHERE code IS NOT NULL
GROUP BY code_list, code
