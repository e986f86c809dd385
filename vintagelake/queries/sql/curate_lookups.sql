-- The greatest text of each code.
SELECT code_list, code, max(code_text) AS code_text
FROM typed_codes
WHERE code IS NOT NULL
GROUP BY code_list, code
