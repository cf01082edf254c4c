SELECT series_id, year_month, value FROM monthly_values
