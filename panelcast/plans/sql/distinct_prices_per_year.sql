SELECT instrument_id, CAST(substr(year_month, 1, 4) AS INTEGER) AS year,
       count(*) AS months, count(DISTINCT gold_usd_per_gram) AS distinct_prices
FROM panel
GROUP BY 1, 2
