SELECT instrument_id, year_month, gold_usd_per_gram, imputed FROM target
