-- The objects that look unchanged but were served with other bytes.
SELECT source_name, source_object, run_ts,
       m.content_hash AS stored_hash, f.content_hash AS served_hash
FROM manifest_diff
JOIN object_fingerprints AS f USING (source_name, source_object, run_ts)
JOIN ingestion_manifest AS m USING (source_name, source_object)
WHERE change_type = 'unchanged' AND size_check = 'ok' AND f.content_hash <> m.content_hash
