-- The daily measures of the current readings.
SELECT * FROM {day_measures:dedupe_latest} ORDER BY city_name, date
