-- Objects per source and status.
SELECT source_name, status, count(*) AS object_count FROM ingestion_manifest GROUP BY ALL
