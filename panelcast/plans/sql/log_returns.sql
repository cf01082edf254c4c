SELECT instrument_id, year_month, gold_return_1m, gold_return_3m, gold_return_6m, gold_return_12m FROM panel_returns
