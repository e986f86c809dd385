-- Every row of the six code lists, trimmed.
SELECT code_list,
       nullif(trim(code, ' '), '') AS code,
       nullif(trim(code_text, ' '), '') AS code_text
FROM raw_codes
WHERE code_list IN ('footnote', 'sector', 'measure', 'class', 'duration', 'seasonal')
