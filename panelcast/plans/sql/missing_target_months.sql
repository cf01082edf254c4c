SELECT c.instrument_id, c.year_month
FROM (
    SELECT instrument_id, strftime(m, '%Y-%m') AS year_month
    FROM (SELECT instrument_id, unnest(generate_series(TIMESTAMP '1975-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS m FROM (SELECT DISTINCT instrument_id FROM target))
) c
WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.instrument_id = c.instrument_id AND t.year_month = c.year_month)
