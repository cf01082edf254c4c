SELECT r.request_id, r.instrument_id, r.target_month, r.origin_month, b.gold_usd_per_gram AS base_price,
       r.gold_return_1m, r.gold_return_3m, r.gold_return_6m, r.gold_return_12m, r.gold_ma3_ratio,
       r.gold_volatility_3m, r.real_rate, r.real_rate_lag1, r.fedfunds_lag1, r.cpi_yoy_lag1, r.yield_spread
FROM (
    SELECT q.request_id, q.instrument_id, q.target_month, f.year_month AS origin_month,
           f.gold_return_1m, f.gold_return_3m, f.gold_return_6m, f.gold_return_12m, f.gold_ma3_ratio,
           f.gold_volatility_3m, f.real_rate, f.real_rate_lag1, f.fedfunds_lag1, f.cpi_yoy_lag1, f.yield_spread
    FROM (
        SELECT request_id, instrument_id, t AS target_month
        FROM (SELECT *, regexp_replace(month_year, '^\s+|\s+$', '', 'g') AS t FROM forecast_requests)
        WHERE regexp_full_match(t, '[0-9]{4}-(0[1-9]|1[0-2])')
    ) q
    ASOF LEFT JOIN features f ON f.instrument_id = q.instrument_id AND f.year_month < q.target_month
) r
ASOF LEFT JOIN panel b ON b.instrument_id = r.instrument_id AND b.year_month < r.target_month
