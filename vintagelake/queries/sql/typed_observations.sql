-- Every raw observation, trimmed and typed, beside its raw form.
SELECT snapshot_ts,
       nullif(trim(r.series_id, ' '), '') AS series_id,
       CASE WHEN regexp_full_match(r.year, ' *[+-]?[0-9]+ *')
            THEN try_cast(r.year AS INTEGER) END AS year,
       upper(nullif(trim(r.period, ' '), '')) AS period,
       CASE WHEN regexp_full_match(r.value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(r.value AS DOUBLE))
            THEN try_cast(r.value AS DOUBLE) END AS value,
       nullif(trim(r.footnote_codes, ' '), '') AS footnote_codes,
       r AS raw
FROM raw_observations AS r
