-- The raw rows that each snapshot does not share with the one before it.
WITH pairs AS (
    SELECT snapshot_ts, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS previous_ts
    FROM (SELECT DISTINCT snapshot_ts FROM raw_observations)
    QUALIFY previous_ts IS NOT NULL
), later AS (
    SELECT snapshot_ts, series_id, year, period, value, footnote_codes FROM raw_observations
), earlier AS (
    SELECT pairs.snapshot_ts, series_id, year, period, value, footnote_codes
    FROM raw_observations AS r JOIN pairs ON r.snapshot_ts = previous_ts
), gained AS (
    SELECT * FROM later EXCEPT ALL SELECT * FROM earlier
), lost AS (
    SELECT * FROM earlier EXCEPT ALL SELECT * FROM later
)
SELECT *, if(only_in_snapshot + only_in_previous = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT snapshot_ts, previous_ts,
           (SELECT count(*) FROM gained WHERE snapshot_ts = pairs.snapshot_ts) AS only_in_snapshot,
           (SELECT count(*) FROM lost WHERE snapshot_ts = pairs.snapshot_ts) AS only_in_previous
    FROM pairs
)
