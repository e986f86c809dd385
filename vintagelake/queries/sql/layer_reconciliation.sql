-- Each snapshot's raw rows beside its curated ones.
WITH delivered AS (
    SELECT snapshot_ts, count(*) AS raw_rows, count(series_id || year || period || value) AS valid
    FROM typed_observations
    GROUP BY snapshot_ts
), kept AS (
    SELECT *, period IN ('Q01', 'Q02', 'Q03', 'Q04') AS quarterly FROM curate_observations
)
SELECT snapshot_ts, raw_rows,
       raw_rows - valid AS rejected_rows,
       valid - count(series_id) AS duplicate_rows,
       count(*) FILTER (quarterly) AS quarterly_rows,
       count(*) FILTER (NOT quarterly) AS other_period_rows,
       count(DISTINCT (series_id, year)) FILTER (quarterly) AS series_years,
       sum(value) FILTER (quarterly) AS value_total
FROM delivered LEFT JOIN kept USING (snapshot_ts)
GROUP BY snapshot_ts, raw_rows, valid
