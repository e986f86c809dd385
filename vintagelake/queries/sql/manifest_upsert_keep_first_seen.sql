-- Each key's last row, with the first-seen time of its first.
SELECT * EXCLUDE (batch_ts)
         REPLACE (first(first_seen_dt) OVER (same_key ORDER BY batch_ts NULLS FIRST) AS first_seen_dt)
FROM manifest_candidates
WINDOW same_key AS (PARTITION BY source_name, source_object)
QUALIFY row_number() OVER (same_key ORDER BY batch_ts DESC NULLS LAST) = 1
