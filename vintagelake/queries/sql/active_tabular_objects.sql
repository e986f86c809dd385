-- The active objects that are neither free text nor JSON, with their table names.
SELECT source_name, source_object, volume_path,
       source_name || '_' || trim(regexp_replace(lower(source_object), '[^a-z0-9]+', '_', 'g'), '_')
           || '_raw' AS table_name,
       count(*) OVER (PARTITION BY source_name, table_name) > 1 AS name_clash
FROM ingestion_manifest
WHERE status = 'active'
  AND source_object NOT IN ('pr.contacts', 'pr.txt')
  AND source_object NOT LIKE '%.json'
