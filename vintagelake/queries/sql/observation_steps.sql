-- Every key in every curated snapshot, present or not, beside its state in the snapshot before.
SELECT snapshot_ts, series_id, year, period, value, footnote_codes,
       lag(value) OVER timeline AS value_before,
       lag(footnote_codes) OVER timeline AS footnote_codes_before
FROM (SELECT DISTINCT series_id, year, period FROM curate_observations)
JOIN snapshot_calendar ON true
LEFT JOIN curate_observations USING (snapshot_ts, series_id, year, period)
WINDOW timeline AS (PARTITION BY series_id, year, period ORDER BY snapshot_ts)
