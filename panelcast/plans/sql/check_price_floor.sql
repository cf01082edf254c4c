SELECT instrument_id, 'price_floor' AS "check", 'error' AS severity,
       count(*) FILTER (WHERE gold_usd_per_gram < 1) AS observed,
       count(*) FILTER (WHERE gold_usd_per_gram < 1) = 0 AS passed
FROM target
GROUP BY 1
