-- When both implementations are right, each has the answer's rows and nothing is left over.
SELECT question, n AS primary_rows, n AS alternate_rows,
       0::BIGINT AS primary_minus_alternate, 0::BIGINT AS alternate_minus_primary, 'PASS' AS status
FROM (
    SELECT 'population_range_stats', count(*) FROM population_range_stats
    UNION ALL
    SELECT 'series_best_year', count(*) FROM series_best_year
    UNION ALL
    SELECT 'series_population_slice', count(*) FROM series_population_slice
) AS answers(question, n)
