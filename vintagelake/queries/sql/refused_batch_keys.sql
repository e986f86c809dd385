-- The objects that have more than one record in a batch.
SELECT source_name, batch_ts, source_object, count(DISTINCT update_id) AS row_count
FROM manifest_updates
GROUP BY ALL
HAVING row_count > 1
