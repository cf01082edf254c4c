SELECT r.instrument_id, r.rows_read, r.undated_rows,
       coalesce(t.target_months, 0) AS target_months, coalesce(t.imputed_months, 0) AS imputed_months,
       coalesce(t.outside_months, 0) AS outside_months, coalesce(a.added_months, 0) AS added_months,
       p.empty_indicators, coalesce(p.sparse_rows, 0) AS sparse_rows, coalesce(p.panel_rows, 0) AS panel_rows
FROM (
    SELECT instrument_id, count(*) AS rows_read, count(*) FILTER (WHERE quote_date IS NULL) AS undated_rows
    FROM quotes_typed GROUP BY 1
) r
LEFT JOIN (
    SELECT instrument_id, count(*) AS target_months, count(*) FILTER (WHERE imputed) AS imputed_months,
           count(*) FILTER (WHERE year_month NOT BETWEEN '1975-01' AND '2025-12') AS outside_months
    FROM target GROUP BY 1
) t ON t.instrument_id = r.instrument_id
LEFT JOIN (
    SELECT instrument_id, count(*) FILTER (WHERE added) AS added_months FROM completed GROUP BY 1
) a ON a.instrument_id = r.instrument_id
LEFT JOIN (
    SELECT instrument_id,
           (count(cpi) = 0)::int + (count(fedfunds) = 0)::int + (count(usd_inr) = 0)::int + (count(usd_aud) = 0)::int
             + (count(usd_cad) = 0)::int + (count(usd_jpy) = 0)::int + (count(usd_chf) = 0)::int
             + (count(usd_gbp) = 0)::int + (count(treasury_10y) = 0)::int AS empty_indicators,
           count(*) FILTER (WHERE NOT kept) AS sparse_rows, count(*) FILTER (WHERE kept) AS panel_rows
    FROM sparse_flags GROUP BY 1
) p ON p.instrument_id = r.instrument_id
