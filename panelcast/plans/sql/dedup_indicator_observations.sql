SELECT series_id, obs_time, value FROM dedup
