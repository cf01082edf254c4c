SELECT instrument_id, year_month, gold_volatility_3m FROM panel_features
