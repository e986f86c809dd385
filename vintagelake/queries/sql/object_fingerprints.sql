-- Each download's size and hash beside its listed size.
SELECT source_name, source_object, run_ts,
       octet_length(content) AS actual_size,
       sha256(content) AS content_hash,
       listed_size,
       CASE WHEN content IS NULL THEN 'no_content'
            WHEN listed_size IS NULL THEN 'unlisted'
            WHEN listed_size <> actual_size THEN 'mismatch'
            ELSE 'ok' END AS size_check
FROM served_files
LEFT JOIN (
    SELECT source_name, source_object, run_ts, max(source_size) AS listed_size
    FROM listing_entries
    GROUP BY ALL
) USING (source_name, source_object, run_ts)
