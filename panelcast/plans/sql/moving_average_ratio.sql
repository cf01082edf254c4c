SELECT instrument_id, year_month, gold_ma3, gold_ma3_ratio FROM panel_features
