-- The links, entries and flaws of each page.
WITH per_name AS (
    SELECT source_name, run_ts, count(*) AS entries,
           count(*) FILTER (source_modified_dt IS NULL OR source_size IS NULL) AS bad
    FROM listing_entries
    GROUP BY source_name, run_ts, source_object
)
SELECT source_name, run_ts,
       coalesce(len(regexp_extract_all(any_value(markup), '<[aA]([\s/][^>]*)?>')), 0) AS link_count,
       coalesce(sum(entries), 0)::BIGINT AS entry_count,
       count(*) FILTER (entries > 1) AS duplicate_names,
       coalesce(sum(bad), 0)::BIGINT AS bad_entries,
       entry_count > 0 AND duplicate_names = 0 AND bad_entries = 0 AS usable
FROM shown_markup LEFT JOIN per_name USING (source_name, run_ts)
GROUP BY source_name, run_ts
