-- The greatest named row of each period.
SELECT *
FROM typed_periods
WHERE period IS NOT NULL AND period_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY period ORDER BY period_abbr DESC NULLS LAST, period_name DESC
) = 1
