-- Per series, the distance from each quarter's first published value to its last.
SELECT series_id,
       count(*) AS observation_count,
       count(*) FILTER (prints > 1) AS revised_count,
       round(sum(revision), 6) AS net_revision,
       round(sum(abs(revision)), 6) AS total_abs_revision,
       max(abs(revision)) AS max_abs_revision
FROM (
    SELECT series_id,
           count(DISTINCT value) AS prints,
           round(arg_max(value, snapshot_ts) - arg_min(value, snapshot_ts), 6) AS revision
    FROM curate_observations
    WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
    GROUP BY series_id, year, period
)
GROUP BY series_id
