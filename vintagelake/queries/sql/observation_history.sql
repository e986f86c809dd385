-- A version lasts from one change of a key's state until the next.
SELECT series_id, year, period, value, footnote_codes,
       snapshot_ts AS start_at,
       lead(snapshot_ts) OVER (PARTITION BY series_id, year, period ORDER BY snapshot_ts) AS end_at
FROM observation_steps
WHERE value IS DISTINCT FROM value_before OR footnote_codes IS DISTINCT FROM footnote_codes_before
QUALIFY value IS NOT NULL
