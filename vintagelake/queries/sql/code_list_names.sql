-- The six code lists.
SELECT unnest(['footnote', 'sector', 'measure', 'class', 'duration', 'seasonal']) AS name
