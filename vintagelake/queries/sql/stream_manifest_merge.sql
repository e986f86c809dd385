-- Each key's most recently seen row.
SELECT * EXCLUDE (update_id, batch_ts)
FROM (SELECT * FROM ingestion_manifest UNION ALL BY NAME SELECT * FROM manifest_updates)
QUALIFY row_number() OVER (
    PARTITION BY source_name, source_object
    ORDER BY last_seen_dt DESC NULLS LAST, update_id DESC NULLS LAST
) = 1
