-- A file is current from one change of its object's state until the next.
WITH records AS (
    SELECT *, if(status = 'removed', NULL, [content_hash, volume_path]) AS state
    FROM (FROM ingestion_manifest UNION ALL BY NAME FROM manifest_updates)
    WHERE last_seen_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_name, source_object, last_seen_dt ORDER BY update_id DESC NULLS LAST
    ) = 1
), turns AS (
    FROM records
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY source_name, source_object ORDER BY last_seen_dt
    )
)
SELECT source_name, source_object, content_hash, volume_path, last_seen_dt AS start_at,
       lead(last_seen_dt) OVER (
           PARTITION BY source_name, source_object ORDER BY last_seen_dt
       ) AS end_at
FROM turns
QUALIFY state IS NOT NULL
