-- The valid observations, with the greatest value of each snapshot and key.
SELECT snapshot_ts, series_id, year, period, value, footnote_codes
FROM typed_observations
WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY snapshot_ts, series_id, year, period
    ORDER BY value DESC, footnote_codes DESC NULLS LAST
) = 1
