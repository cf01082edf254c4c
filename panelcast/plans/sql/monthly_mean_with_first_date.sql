SELECT series_id, year_month, CAST(min(obs_time) AS DATE) AS first_date, avg(value) AS value
FROM obs_class
WHERE grain_class = 'monthly'
GROUP BY 1, 2
