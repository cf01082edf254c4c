SELECT instrument_id, quote_date, price, open, high, low, fallback_price, repaired_price, loaded_at, line_no
FROM clean_quotes
