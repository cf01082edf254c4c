SELECT instrument_id,
       count(*) AS rows,
       count(*) FILTER (WHERE quote_date IS NULL) AS bad_date,
       count(*) FILTER (WHERE quote_date IS NOT NULL AND repaired_price = price) AS kept_price,
       count(*) FILTER (WHERE quote_date IS NOT NULL AND repaired_price IS NOT NULL
                          AND (price IS NULL OR repaired_price <> price)) AS from_fallback,
       count(*) FILTER (WHERE quote_date IS NOT NULL AND repaired_price IS NULL) AS nulled
FROM quotes_repaired
GROUP BY 1
