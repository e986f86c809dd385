-- Every raw population record, trimmed.
SELECT nullif(trim(nation, ' '), '') AS nation,
       nullif(trim(nation_id, ' '), '') AS nation_id,
       year,
       population
FROM raw_population
