-- The greatest figure of each year under any spelling of the nation.
SELECT *
FROM curate_population
WHERE lower(nation) = 'united states'
QUALIFY row_number() OVER (PARTITION BY year ORDER BY population DESC, nation DESC) = 1
