SELECT instrument_id, year_month, kept FROM sparse_flags
