-- Each listing page without its comments, scripts and styles.
SELECT source_name, run_ts, base_url,
       regexp_replace(
           html, '<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>', '', 'gis'
       ) AS markup
FROM listing_pages
