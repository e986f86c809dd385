-- How many quarters the current series-years have.
SELECT count(*) AS series_years,
       min(quarters) AS min_quarters,
       max(quarters) AS max_quarters,
       count(*) FILTER (quarters < 4) AS partial_rows,
       count(*) FILTER (quarters > 4) AS invalid_rows
FROM (SELECT count(DISTINCT period) AS quarters FROM current_quarters GROUP BY series_id, year)
