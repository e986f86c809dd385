-- Every raw period, trimmed.
SELECT upper(period) AS period, period_abbr, period_name
FROM (SELECT nullif(trim(COLUMNS(*), ' '), '') FROM raw_periods)
