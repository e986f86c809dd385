-- The rules on series, periods, population and codes, tested on the best row of each key.
-- The outer joins keep the rules of an empty table in the result.
WITH best_series AS (
    SELECT * FROM typed_series
    QUALIFY row_number() OVER (
        PARTITION BY series_id
        ORDER BY (series_id || sector_code || measure_code) IS NULL, sector_code DESC NULLS LAST,
                 class_code DESC NULLS LAST, measure_code DESC NULLS LAST
    ) = 1
), best_periods AS (
    SELECT * FROM typed_periods
    QUALIFY row_number() OVER (
        PARTITION BY period
        ORDER BY (period || period_name) IS NULL, period_abbr DESC NULLS LAST,
                 period_name DESC NULLS LAST
    ) = 1
), best_population AS (
    SELECT nation, year, max(population) AS population FROM typed_population GROUP BY ALL
), outcomes AS (
    SELECT 'series' AS dataset, present, rules.*
    FROM (SELECT *, true AS present FROM best_series) RIGHT JOIN (SELECT 1) ON true, LATERAL (
        VALUES ('series_id_not_null', 'drop', series_id IS NOT NULL),
               ('sector_code_not_null', 'drop', sector_code IS NOT NULL),
               ('measure_code_not_null', 'drop', measure_code IS NOT NULL),
               ('series_id_looks_like_pr', 'warn', series_id LIKE 'PR%')
    ) AS rules(rule_name, action, ok)
    UNION ALL
    SELECT 'period', present, rules.*
    FROM (SELECT *, true AS present FROM best_periods) RIGHT JOIN (SELECT 1) ON true, LATERAL (
        VALUES ('period_not_null', 'drop', period IS NOT NULL),
               ('period_name_not_null', 'drop', period_name IS NOT NULL),
               ('period_code_well_formed', 'warn', regexp_full_match(period, '[A-Z][0-9][0-9]'))
    ) AS rules
    UNION ALL
    SELECT 'population', present, rules.*
    FROM (SELECT *, true AS present FROM best_population) RIGHT JOIN (SELECT 1) ON true, LATERAL (
        VALUES ('nation_not_null', 'drop', nation IS NOT NULL),
               ('year_not_null', 'drop', year IS NOT NULL),
               ('population_not_null', 'drop', population IS NOT NULL),
               ('population_positive', 'drop', population > 0),
               ('year_in_plausible_range', 'warn', year BETWEEN 1900 AND 2026)
    ) AS rules
)
SELECT dataset, rule_name, action,
       count(*) FILTER (ok) AS passed,
       count(present) FILTER (ok IS NOT TRUE) AS failed
FROM outcomes
GROUP BY ALL
UNION ALL
SELECT name, name || '_code_not_null', 'drop',
       count(DISTINCT code), count(DISTINCT code_list) FILTER (code IS NULL)
FROM code_list_names LEFT JOIN typed_codes ON code_list = name
GROUP BY name
