-- A file is a version if its path can be written again from the names and the time in it.
WITH parsed AS (
    SELECT volume_path, octet_length(content) AS file_size, split(volume_path, '/') AS parts,
           try_strptime(parts[5][3:23], '%Y%m%dT%H%M%S%f') AS stamped,
           strftime(stamped, '/v=%Y%m%dT%H%M%S%f') AS stamp,
           parts[2] <> '' AND parts[6] <> '' AND year(stamped) > 0 AND volume_path IN (
               'raw/' || parts[2] || '/inbound/' || parts[6] || stamp || '/' || parts[6],
               'raw/' || parts[2] || '/inbound/population' || stamp || 'Z/' || parts[6]
           ) AS is_version
    FROM archived_files
), named AS (
    SELECT volume_path, file_size,
           if(is_version, parts[2], NULL) AS source_name,
           if(is_version, parts[6], NULL) AS source_object,
           if(is_version, stamped AT TIME ZONE 'UTC', NULL) AS version_ts
    FROM parsed
), judged AS (
    SELECT named.*, ingested_dt,
           CASE WHEN version_ts IS NULL THEN 'stray'
                WHEN m.volume_path = named.volume_path THEN 'current'
                WHEN version_ts < ingested_dt THEN 'superseded'
                ELSE 'unreferenced' END AS role
    FROM named LEFT JOIN ingestion_manifest m USING (source_name, source_object)
)
SELECT volume_path, source_name, source_object, version_ts, role,
       if(role = 'superseded', coalesce((
           SELECT min(later.version_ts) FROM judged later
           WHERE later.source_name = own.source_name AND later.source_object = own.source_object
             AND later.role = 'superseded' AND later.version_ts > own.version_ts
       ), ingested_dt), NULL) AS superseded_at,
       file_size
FROM judged own
