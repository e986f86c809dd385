-- The curated rows of the latest snapshot.
SELECT *
FROM curate_observations
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM curate_observations)
