-- The curated snapshots, each with the one before and after it.
SELECT snapshot_ts,
       lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS previous_ts,
       lead(snapshot_ts) OVER (ORDER BY snapshot_ts) AS next_ts
FROM (SELECT DISTINCT snapshot_ts FROM curate_observations)
