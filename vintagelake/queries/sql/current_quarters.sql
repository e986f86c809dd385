-- The current rows that are quarters.
SELECT * FROM current_observations WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
