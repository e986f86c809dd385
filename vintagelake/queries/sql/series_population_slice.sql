-- The first quarter of the headline series.
SELECT * FROM population_analysis WHERE series_id = 'PRS00000001' AND period = 'Q01'
