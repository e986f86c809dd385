-- The raw series whose base year says something, but no number.
SELECT *
FROM raw_series
WHERE trim(base_year, ' ') NOT IN ('', '-')
  AND try_cast(regexp_extract(base_year, '^ *[+-]?[0-9]+ *$') AS INTEGER) IS NULL
