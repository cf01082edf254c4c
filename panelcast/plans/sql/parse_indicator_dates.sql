SELECT series_id, obs_time, value, loaded_at, line_no FROM obs_valid
