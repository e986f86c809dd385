-- The stored manifest rows, and the records of all batches that name no object twice.
SELECT *, NULL::TIMESTAMPTZ AS batch_ts FROM ingestion_manifest
UNION ALL BY NAME
SELECT * EXCLUDE (update_id)
FROM manifest_updates
SEMI JOIN (
    SELECT source_name, batch_ts
    FROM manifest_updates
    GROUP BY ALL
    HAVING count(DISTINCT update_id) = count(DISTINCT source_object)
) USING (source_name, batch_ts)
