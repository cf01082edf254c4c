SELECT instrument_id, year_month, gold_return_next FROM panel_returns
