SELECT q.request_id, q.instrument_id, q.target_month, p.year_month AS fx_month,
       MAP {
           'usd_inr': CASE WHEN isnan(p.usd_inr) THEN NULL ELSE round_even(p.usd_inr, 4) END,
           'usd_aud': CASE WHEN isnan(p.usd_aud) THEN NULL ELSE round_even(p.usd_aud, 4) END,
           'usd_cad': CASE WHEN isnan(p.usd_cad) THEN NULL ELSE round_even(p.usd_cad, 4) END,
           'usd_jpy': CASE WHEN isnan(p.usd_jpy) THEN NULL ELSE round_even(p.usd_jpy, 4) END,
           'usd_chf': CASE WHEN isnan(p.usd_chf) THEN NULL ELSE round_even(p.usd_chf, 4) END,
           'usd_gbp': CASE WHEN isnan(p.usd_gbp) THEN NULL ELSE round_even(p.usd_gbp, 4) END
       } AS fx_rates
FROM (
    SELECT request_id, instrument_id, t AS target_month
    FROM (SELECT *, regexp_replace(month_year, '^\s+|\s+$', '', 'g') AS t FROM forecast_requests)
    WHERE regexp_full_match(t, '[0-9]{4}-(0[1-9]|1[0-2])')
) q
ASOF LEFT JOIN panel p ON p.instrument_id = q.instrument_id AND p.year_month <= q.target_month
