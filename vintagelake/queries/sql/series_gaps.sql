-- The quarters between each present quarter and the next.
SELECT series_id,
       (since + 1) // 4 AS from_year, 'Q0' || ((since + 1) % 4 + 1) AS from_period,
       (until - 1) // 4 AS to_year, 'Q0' || ((until - 1) % 4 + 1) AS to_period,
       (until - since - 1)::BIGINT AS missing_quarters
FROM (
    SELECT series_id, year * 4 + period[3]::INTEGER - 1 AS until,
           lag(until) OVER (PARTITION BY series_id ORDER BY year, period) AS since
    FROM current_quarters
    WHERE year BETWEEN 1900 AND year(snapshot_ts AT TIME ZONE 'UTC') + 2
)
WHERE until - since > 1
