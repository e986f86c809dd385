-- The downloads whose bytes differ from the object's previous ones, with their paths.
SELECT source_name, source_object, run_ts,
       'raw/' || source_name || '/inbound/' || source_object AS landing_dir,
       landing_dir || '/v=' || strftime(run_ts AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S%f') AS version_dir,
       version_dir || '/' || source_object AS volume_path,
       octet_length(content) AS source_size,
       sha256(content) AS content_hash
FROM served_files
WHERE content IS NOT NULL
QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY source_name, source_object ORDER BY run_ts)
