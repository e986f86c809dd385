-- The current observations with their codes spelled out.
WITH cited AS (
    SELECT footnote_codes, trim(unnest(pieces), ' ') AS code, generate_subscripts(pieces, 1) AS place
    FROM (SELECT DISTINCT footnote_codes, split(footnote_codes, ',') AS pieces
          FROM current_observations)
), spelled AS (
    SELECT footnote_codes, string_agg(code_text, '; ' ORDER BY place) AS footnote_text
    FROM cited JOIN curate_lookups USING (code)
    WHERE code_list = 'footnote'
    GROUP BY footnote_codes
)
SELECT series_id, year, period, value, series_label, period_name, footnote_text
FROM current_observations
LEFT JOIN spelled USING (footnote_codes)
LEFT JOIN series_enriched USING (series_id)
LEFT JOIN curate_periods USING (period)
