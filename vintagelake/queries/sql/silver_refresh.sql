-- The raw, rejected, stored and current rows of each silver table.
WITH replaced(table_name, raw_rows, rejected_rows, stored_rows) AS (
    SELECT 'series', count(*), count(*) - count(series_id || sector_code || measure_code),
           (SELECT count(*) FROM curate_series)
    FROM typed_series
    UNION ALL
    SELECT 'period', count(*), count(*) - count(period || period_name),
           (SELECT count(*) FROM curate_periods)
    FROM typed_periods
    UNION ALL
    SELECT 'population', count(*), count(*) - count(nation || year) FILTER (population > 0),
           (SELECT count(*) FROM curate_population)
    FROM typed_population
    UNION ALL
    SELECT name, count(code_list), count(code_list) - count(code), count(DISTINCT code)
    FROM code_list_names LEFT JOIN typed_codes ON code_list = name
    GROUP BY name
)
SELECT *, stored_rows AS current_rows FROM replaced
UNION ALL
SELECT 'observations',
       (SELECT count(*) FROM raw_observations),
       (SELECT count(*) FROM observation_quarantine),
       count(*),
       count(*) - count(end_at)
FROM observation_history
