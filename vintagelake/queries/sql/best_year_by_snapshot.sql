-- Each series' best year in every snapshot, beside the one it had before.
SELECT *, lag(best_year) OVER (PARTITION BY series_id ORDER BY snapshot_ts) AS previous_best_year
FROM (
    SELECT snapshot_ts, series_id, year AS best_year, annual_value AS best_year_value, quarter_count
    FROM yearly_totals_by_snapshot
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_ts, series_id ORDER BY annual_value DESC, year DESC
    ) = 1
)
