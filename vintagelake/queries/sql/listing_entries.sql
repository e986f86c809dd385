-- The entries in the visible text of each page.
WITH found AS (
    SELECT source_name, run_ts, base_url,
           unnest(regexp_extract_all(
               regexp_replace(markup, '<[^>]*>|&nbsp;', ' ', 'g')
                   .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&'),
               '\d\d?/\d\d?/\d{4}\s+\d\d?:\d\d\s+[AP]M\s+\d+\s+\S+'
           )).regexp_split_to_array('\s+') AS items
    FROM shown_markup
)
SELECT source_name, run_ts,
       items[5] AS source_object,
       base_url || items[5] AS source_url,
       try_strptime(concat_ws(' ', items[1], items[2], items[3]), '%m/%d/%Y %I:%M %p')
           AT TIME ZONE 'UTC' AS source_modified_dt,
       try_cast(items[4] AS BIGINT) AS source_size
FROM found
