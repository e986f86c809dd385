-- Each published annual average beside the mean of its quarters.
SELECT *,
       CASE WHEN quarter_count < 4 THEN 'incomplete'
            WHEN abs(deviation) > 0.1 THEN 'mismatch'
            ELSE 'ok' END AS verdict
FROM (
    SELECT series_id, year, a.value AS published_average, count(q.value) AS quarter_count,
           if(quarter_count = 4, round(avg(q.value), 6), NULL) AS computed_average,
           if(quarter_count = 4, round(a.value - avg(q.value), 6), NULL) AS deviation
    FROM current_observations AS a
    LEFT JOIN current_quarters AS q USING (series_id, year)
    WHERE a.period = 'Q05'
    GROUP BY series_id, year, a.value
)
