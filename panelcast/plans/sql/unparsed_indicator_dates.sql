SELECT series_id, count(*) AS dropped_rows
FROM obs_parsed
WHERE obs_time IS NULL
GROUP BY 1
