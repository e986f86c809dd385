-- The keys that have more than one row in a snapshot.
SELECT snapshot_ts, series_id, year, period,
       count(*) AS row_count,
       count(DISTINCT value) AS distinct_values,
       min(value) AS min_value,
       max(value) AS max_value
FROM typed_observations
WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
