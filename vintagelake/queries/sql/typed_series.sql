-- Every raw series description, trimmed and typed.
SELECT series_id, sector_code, class_code, measure_code, duration_code, seasonal AS seasonal_code,
       try_cast(regexp_extract(base_year, '^[+-]?[0-9]+$') AS INTEGER) AS base_year,
       footnote_codes,
       try_cast(regexp_extract(begin_year, '^[+-]?[0-9]+$') AS INTEGER) AS begin_year,
       upper(begin_period) AS begin_period,
       try_cast(regexp_extract(end_year, '^[+-]?[0-9]+$') AS INTEGER) AS end_year,
       upper(end_period) AS end_period
FROM (SELECT nullif(trim(COLUMNS(*), ' '), '') FROM raw_series)
