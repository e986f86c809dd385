-- The listed objects of each usable page, and then the tracked ones that it does not list.
SELECT source_name, run_ts, source_object,
       CASE WHEN m.source_name IS NULL THEN 'new'
            WHEN status = 'removed' THEN 'reactivated'
            WHEN m.source_modified_dt = e.source_modified_dt AND m.source_size = e.source_size
                THEN 'unchanged'
            ELSE 'changed_candidate' END AS change_type
FROM listing_entries AS e
JOIN listing_page_audit USING (source_name, run_ts)
LEFT JOIN ingestion_manifest AS m USING (source_name, source_object)
WHERE usable
UNION ALL
SELECT source_name, run_ts, source_object, if(status = 'removed', 'already_removed', 'removed')
FROM ingestion_manifest
JOIN listing_page_audit USING (source_name)
ANTI JOIN listing_entries USING (source_name, run_ts, source_object)
WHERE usable
