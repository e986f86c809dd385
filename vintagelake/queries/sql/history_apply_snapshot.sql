-- The history rows that the latest snapshot closes and opens.
SELECT h.*, if(start_at = snapshot_ts, 'open', 'close') AS action
FROM observation_history AS h
JOIN snapshot_calendar ON next_ts IS NULL AND snapshot_ts IN (start_at, end_at)
