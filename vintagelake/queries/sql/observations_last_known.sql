-- Each key as it last appeared.
SELECT series_id, year, period, value, footnote_codes,
       min(snapshot_ts) OVER same_key AS first_seen_ts,
       snapshot_ts AS last_seen_ts,
       snapshot_ts < max(snapshot_ts) OVER () AS withdrawn
FROM curate_observations
WINDOW same_key AS (PARTITION BY series_id, year, period)
QUALIFY snapshot_ts = max(snapshot_ts) OVER same_key
