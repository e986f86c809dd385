-- The greatest valid description of each series.
SELECT *
FROM typed_series
WHERE series_id IS NOT NULL AND sector_code IS NOT NULL AND measure_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY series_id
    ORDER BY sector_code DESC, class_code DESC NULLS LAST, measure_code DESC,
             duration_code DESC NULLS LAST, seasonal_code DESC NULLS LAST,
             base_year DESC NULLS LAST, footnote_codes DESC NULLS LAST,
             begin_year DESC NULLS LAST, begin_period DESC NULLS LAST,
             end_year DESC NULLS LAST, end_period DESC NULLS LAST
) = 1
