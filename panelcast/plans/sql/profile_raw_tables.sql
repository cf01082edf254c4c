SELECT 'quote_rows' AS table_name, 'instrument_id' AS column_name, count(*) AS rows, count(*) - count(instrument_id) AS nulls, count(instrument_id) AS non_null FROM quote_rows
UNION ALL
SELECT 'quote_rows' AS table_name, 'quote_date' AS column_name, count(*) AS rows, count(*) - count(quote_date) AS nulls, count(quote_date) AS non_null FROM quote_rows
UNION ALL
SELECT 'quote_rows' AS table_name, 'price' AS column_name, count(*) AS rows, count(*) - count(price) AS nulls, count(price) AS non_null FROM quote_rows
UNION ALL
SELECT 'quote_rows' AS table_name, 'open' AS column_name, count(*) AS rows, count(*) - count(open) AS nulls, count(open) AS non_null FROM quote_rows
UNION ALL
SELECT 'quote_rows' AS table_name, 'high' AS column_name, count(*) AS rows, count(*) - count(high) AS nulls, count(high) AS non_null FROM quote_rows
UNION ALL
SELECT 'quote_rows' AS table_name, 'low' AS column_name, count(*) AS rows, count(*) - count(low) AS nulls, count(low) AS non_null FROM quote_rows
UNION ALL
SELECT 'quote_rows' AS table_name, 'vol' AS column_name, count(*) AS rows, count(*) - count(vol) AS nulls, count(vol) AS non_null FROM quote_rows
UNION ALL
SELECT 'quote_rows' AS table_name, 'change_pct' AS column_name, count(*) AS rows, count(*) - count(change_pct) AS nulls, count(change_pct) AS non_null FROM quote_rows
UNION ALL
SELECT 'quote_rows' AS table_name, 'loaded_at' AS column_name, count(*) AS rows, count(*) - count(loaded_at) AS nulls, count(loaded_at) AS non_null FROM quote_rows
UNION ALL
SELECT 'quote_rows' AS table_name, 'line_no' AS column_name, count(*) AS rows, count(*) - count(line_no) AS nulls, count(line_no) AS non_null FROM quote_rows
UNION ALL
SELECT 'indicator_obs' AS table_name, 'series_id' AS column_name, count(*) AS rows, count(*) - count(series_id) AS nulls, count(series_id) AS non_null FROM indicator_obs
UNION ALL
SELECT 'indicator_obs' AS table_name, 'observation_date' AS column_name, count(*) AS rows, count(*) - count(observation_date) AS nulls, count(observation_date) AS non_null FROM indicator_obs
UNION ALL
SELECT 'indicator_obs' AS table_name, 'value' AS column_name, count(*) AS rows, count(*) - count(value) AS nulls, count(value) AS non_null FROM indicator_obs
UNION ALL
SELECT 'indicator_obs' AS table_name, 'loaded_at' AS column_name, count(*) AS rows, count(*) - count(loaded_at) AS nulls, count(loaded_at) AS non_null FROM indicator_obs
UNION ALL
SELECT 'indicator_obs' AS table_name, 'line_no' AS column_name, count(*) AS rows, count(*) - count(line_no) AS nulls, count(line_no) AS non_null FROM indicator_obs
UNION ALL
SELECT 'indicator_series' AS table_name, 'series_id' AS column_name, count(*) AS rows, count(*) - count(series_id) AS nulls, count(series_id) AS non_null FROM indicator_series
UNION ALL
SELECT 'indicator_series' AS table_name, 'economy_id' AS column_name, count(*) AS rows, count(*) - count(economy_id) AS nulls, count(economy_id) AS non_null FROM indicator_series
UNION ALL
SELECT 'indicator_series' AS table_name, 'code' AS column_name, count(*) AS rows, count(*) - count(code) AS nulls, count(code) AS non_null FROM indicator_series
UNION ALL
SELECT 'indicator_series' AS table_name, 'concept' AS column_name, count(*) AS rows, count(*) - count(concept) AS nulls, count(concept) AS non_null FROM indicator_series
UNION ALL
SELECT 'indicator_series' AS table_name, 'grain' AS column_name, count(*) AS rows, count(*) - count(grain) AS nulls, count(grain) AS non_null FROM indicator_series
UNION ALL
SELECT 'indicator_series' AS table_name, 'title' AS column_name, count(*) AS rows, count(*) - count(title) AS nulls, count(title) AS non_null FROM indicator_series
UNION ALL
SELECT 'indicator_series' AS table_name, 'units' AS column_name, count(*) AS rows, count(*) - count(units) AS nulls, count(units) AS non_null FROM indicator_series
UNION ALL
SELECT 'panel_inputs' AS table_name, 'instrument_id' AS column_name, count(*) AS rows, count(*) - count(instrument_id) AS nulls, count(instrument_id) AS non_null FROM panel_inputs
UNION ALL
SELECT 'panel_inputs' AS table_name, 'role' AS column_name, count(*) AS rows, count(*) - count(role) AS nulls, count(role) AS non_null FROM panel_inputs
UNION ALL
SELECT 'panel_inputs' AS table_name, 'series_id' AS column_name, count(*) AS rows, count(*) - count(series_id) AS nulls, count(series_id) AS non_null FROM panel_inputs
UNION ALL
SELECT 'instruments' AS table_name, 'instrument_id' AS column_name, count(*) AS rows, count(*) - count(instrument_id) AS nulls, count(instrument_id) AS non_null FROM instruments
UNION ALL
SELECT 'instruments' AS table_name, 'symbol' AS column_name, count(*) AS rows, count(*) - count(symbol) AS nulls, count(symbol) AS non_null FROM instruments
UNION ALL
SELECT 'instruments' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) - count(name) AS nulls, count(name) AS non_null FROM instruments
UNION ALL
SELECT 'instruments' AS table_name, 'economy_id' AS column_name, count(*) AS rows, count(*) - count(economy_id) AS nulls, count(economy_id) AS non_null FROM instruments
UNION ALL
SELECT 'instruments' AS table_name, 'quote_grain' AS column_name, count(*) AS rows, count(*) - count(quote_grain) AS nulls, count(quote_grain) AS non_null FROM instruments
UNION ALL
SELECT 'forecast_requests' AS table_name, 'request_id' AS column_name, count(*) AS rows, count(*) - count(request_id) AS nulls, count(request_id) AS non_null FROM forecast_requests
UNION ALL
SELECT 'forecast_requests' AS table_name, 'instrument_id' AS column_name, count(*) AS rows, count(*) - count(instrument_id) AS nulls, count(instrument_id) AS non_null FROM forecast_requests
UNION ALL
SELECT 'forecast_requests' AS table_name, 'month_year' AS column_name, count(*) AS rows, count(*) - count(month_year) AS nulls, count(month_year) AS non_null FROM forecast_requests
UNION ALL
SELECT 'forecast_requests' AS table_name, 'requested_at' AS column_name, count(*) AS rows, count(*) - count(requested_at) AS nulls, count(requested_at) AS non_null FROM forecast_requests
UNION ALL
SELECT 'economies' AS table_name, 'economy_id' AS column_name, count(*) AS rows, count(*) - count(economy_id) AS nulls, count(economy_id) AS non_null FROM economies
UNION ALL
SELECT 'economies' AS table_name, 'code' AS column_name, count(*) AS rows, count(*) - count(code) AS nulls, count(code) AS non_null FROM economies
UNION ALL
SELECT 'economies' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) - count(name) AS nulls, count(name) AS non_null FROM economies
UNION ALL
SELECT 'economies' AS table_name, 'currency' AS column_name, count(*) AS rows, count(*) - count(currency) AS nulls, count(currency) AS non_null FROM economies
