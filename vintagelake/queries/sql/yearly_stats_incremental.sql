-- The difference between the yearly totals of the last two snapshots.
WITH latest AS (
    SELECT * FROM snapshot_calendar WHERE next_ts IS NULL
), fresh AS (
    SELECT * FROM yearly_totals_by_snapshot WHERE snapshot_ts = (SELECT snapshot_ts FROM latest)
), stored AS (
    SELECT * FROM yearly_totals_by_snapshot WHERE snapshot_ts = (SELECT previous_ts FROM latest)
)
SELECT series_id, year,
       CASE WHEN stored.snapshot_ts IS NULL THEN 'insert'
            WHEN fresh.snapshot_ts IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       fresh.annual_value, fresh.quarter_count, stored.annual_value AS previous_value
FROM fresh FULL JOIN stored USING (series_id, year)
WHERE fresh.annual_value IS DISTINCT FROM stored.annual_value
   OR fresh.quarter_count <> stored.quarter_count
