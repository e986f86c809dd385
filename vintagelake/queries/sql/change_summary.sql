-- The size of each run by change type.
SELECT run_ts, change_type,
       count(*) AS object_count,
       count(DISTINCT source_name) AS source_count,
       coalesce(sum(source_size), 0)::BIGINT AS listed_bytes
FROM manifest_diff
LEFT JOIN listing_entries USING (source_name, run_ts, source_object)
GROUP BY run_ts, change_type
