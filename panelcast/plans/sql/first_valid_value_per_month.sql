SELECT series_id, year_month, min(obs_time) AS first_time, arg_min(value, obs_time) AS value
FROM obs_class
WHERE grain_class IN ('daily', 'intraday') AND value IS NOT NULL
GROUP BY 1, 2
