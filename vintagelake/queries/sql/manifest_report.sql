-- The manifest, numbered by object within each source.
SELECT source_name,
       (row_number() OVER (PARTITION BY source_name ORDER BY source_object))::INTEGER AS position,
       source_object, status, source_modified_dt, source_size, content_hash, landing_dir,
       volume_path, first_seen_dt, last_seen_dt, ingested_dt
FROM ingestion_manifest
