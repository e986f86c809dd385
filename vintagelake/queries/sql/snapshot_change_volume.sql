-- What each snapshot does to the keys of the one before it.
SELECT snapshot_ts,
       count(value) FILTER (value_before IS NULL) AS inserted,
       count(value_before) FILTER (value IS NULL) AS deleted,
       count(*) FILTER (value <> value_before) AS value_revised,
       count(*) FILTER (
           value = value_before AND footnote_codes IS DISTINCT FROM footnote_codes_before
       ) AS footnote_only,
       count(*) FILTER (
           value = value_before AND footnote_codes IS NOT DISTINCT FROM footnote_codes_before
       ) AS unchanged
FROM observation_steps
GROUP BY snapshot_ts
