SELECT instrument_id, year_month, fedfunds_lag1, cpi_yoy_lag1, real_rate_lag1 FROM panel_features
