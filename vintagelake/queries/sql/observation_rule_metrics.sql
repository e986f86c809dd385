-- The seven observation rules, tested on one row per snapshot and key.
SELECT snapshot_ts, rule_name, action,
       count(*) FILTER (ok) AS passed,
       count(*) FILTER (ok IS NOT TRUE) AS failed
FROM (
    SELECT snapshot_ts, series_id, year, period, max(value) AS value
    FROM typed_observations
    GROUP BY ALL
), LATERAL (
    VALUES ('series_id_not_null', 'drop', series_id IS NOT NULL),
           ('year_not_null', 'drop', year IS NOT NULL),
           ('period_not_null', 'drop', period IS NOT NULL),
           ('value_is_numeric', 'drop', value IS NOT NULL),
           ('series_id_looks_like_pr', 'warn', series_id LIKE 'PR%'),
           ('year_in_plausible_range', 'warn',
            year BETWEEN 1900 AND year(snapshot_ts AT TIME ZONE 'UTC') + 2),
           ('period_code_well_formed', 'warn', regexp_full_match(period, 'Q[0-9][0-9]'))
) AS rules(rule_name, action, ok)
GROUP BY ALL
