-- The greatest positive population of each nation and year.
SELECT *
FROM typed_population
WHERE nation IS NOT NULL AND year IS NOT NULL AND population > 0
QUALIFY row_number() OVER (
    PARTITION BY nation, year ORDER BY population DESC, nation_id DESC NULLS LAST
) = 1
