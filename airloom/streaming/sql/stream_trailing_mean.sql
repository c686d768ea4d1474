SELECT * EXCLUDE (sensor, metric)
FROM ${trailing_mean}
WHERE sensor = 'BH1750' AND metric = 'illumination'
