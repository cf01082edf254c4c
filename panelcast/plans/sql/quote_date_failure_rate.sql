SELECT instrument_id,
       count(*) AS rows,
       count(*) FILTER (WHERE quote_date IS NULL) AS unparsed,
       count(*) FILTER (WHERE quote_date IS NULL) / count(*) AS failure_rate,
       count(*) FILTER (WHERE quote_date IS NULL) / count(*) > 0.1 AS use_part_fallback
FROM quotes_typed
GROUP BY 1
