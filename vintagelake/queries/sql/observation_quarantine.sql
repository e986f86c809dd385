-- The raw observations that fail a drop rule, with the rules that they fail.
SELECT raw.series_id, raw.year, raw.period, raw.value, raw.footnote_codes, snapshot_ts,
       concat_ws(',',
                 if(t.series_id IS NULL, 'series_id_not_null', NULL),
                 if(t.year IS NULL, 'year_not_null', NULL),
                 if(t.period IS NULL, 'period_not_null', NULL),
                 if(t.value IS NULL, 'value_is_numeric', NULL)) AS failed_rules
FROM typed_observations AS t
WHERE failed_rules <> ''
