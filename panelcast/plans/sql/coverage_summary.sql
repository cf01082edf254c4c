SELECT c.series_id, c.grain_class AS frequency, v.first_date, v.last_date, coalesce(v.valid_obs, 0) AS valid_obs
FROM catalog c
LEFT JOIN (
    SELECT series_id, CAST(min(obs_time) AS DATE) AS first_date, CAST(max(obs_time) AS DATE) AS last_date, count(*) AS valid_obs
    FROM dedup WHERE value IS NOT NULL GROUP BY 1
) v ON v.series_id = c.series_id
