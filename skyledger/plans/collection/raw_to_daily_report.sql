-- The daily report of the published table.
SELECT * FROM {day_measures:snapshot_hours} ORDER BY city_name, date
