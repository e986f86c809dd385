-- The versions that were valid at the start of 2025, beside the current values.
SELECT h.*, c.value AS current_value
FROM observation_history AS h
LEFT JOIN current_observations AS c USING (series_id, year, period)
WHERE start_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND (end_at IS NULL OR end_at > TIMESTAMPTZ '2025-01-01 00:00:00+00')
