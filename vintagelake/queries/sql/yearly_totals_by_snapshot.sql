-- The sum of the quarters of each series and year, in every snapshot.
SELECT snapshot_ts, series_id, year, round(sum(value), 6) AS annual_value, count(*) AS quarter_count
FROM curate_observations
WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
GROUP BY ALL
