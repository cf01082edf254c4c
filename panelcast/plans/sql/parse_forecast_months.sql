SELECT request_id, instrument_id,
       CASE WHEN regexp_full_match(t, '[0-9]{4}-(0[1-9]|1[0-2])') THEN t END AS target_month,
       coalesce(regexp_full_match(t, '[0-9]{4}-(0[1-9]|1[0-2])'), false) AS valid
FROM (SELECT *, regexp_replace(month_year, '^\s+|\s+$', '', 'g') AS t FROM forecast_requests)
