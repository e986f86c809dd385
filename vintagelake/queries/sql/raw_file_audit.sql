-- Every manifest row against the bytes at its path.
SELECT source_name, source_object, m.volume_path,
       octet_length(content) AS actual_size, sha256(content) AS actual_hash,
       CASE WHEN m.volume_path IS NULL THEN 'no_path'
            WHEN f.volume_path IS NULL THEN 'missing'
            WHEN content IS NULL THEN 'unreadable'
            WHEN content_hash = actual_hash THEN 'ok'
            WHEN content_hash <> actual_hash OR source_size <> actual_size THEN 'altered'
            ELSE 'unverified' END AS verdict
FROM ingestion_manifest m LEFT JOIN archived_files f ON m.volume_path = f.volume_path
