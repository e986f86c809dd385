-- What the download of each flagged object leads to.
SELECT source_name, run_ts, source_object, change_type,
       f.content_hash, m.content_hash AS stored_hash,
       CASE WHEN size_check IS DISTINCT FROM 'ok' THEN 'fetch_failed'
            WHEN change_type = 'changed_candidate' AND f.content_hash = m.content_hash
                THEN 'metadata_only'
            ELSE 'land' END AS action
FROM manifest_diff
LEFT JOIN object_fingerprints AS f USING (source_name, source_object, run_ts)
LEFT JOIN ingestion_manifest AS m USING (source_name, source_object)
WHERE change_type IN ('new', 'reactivated', 'changed_candidate')
