-- Each series with the texts of its codes.
SELECT *, concat_ws(' | ', sector_name, measure_text, class_text) AS series_label
FROM (
    SELECT series_id,
           sector_code, texts['sector/' || sector_code] AS sector_name,
           measure_code, texts['measure/' || measure_code] AS measure_text,
           class_code, texts['class/' || class_code] AS class_text,
           duration_code, texts['duration/' || duration_code] AS duration_text,
           seasonal_code, texts['seasonal/' || seasonal_code] AS seasonal_text
    FROM curate_series, (
        SELECT map_from_entries(list((code_list || '/' || code, code_text))) AS texts
        FROM curate_lookups
    )
)
