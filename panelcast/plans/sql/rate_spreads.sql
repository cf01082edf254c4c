SELECT instrument_id, year_month, real_rate, yield_spread FROM panel_returns
