SELECT s.split, count(*) AS rows, count(DISTINCT s.instrument_id) AS instruments,
       min(s.year_month) AS first_month, max(s.year_month) AS last_month,
       min(p.gold_usd_per_gram) AS min_price, max(p.gold_usd_per_gram) AS max_price
FROM splits s LEFT JOIN panel p ON p.instrument_id = s.instrument_id AND p.year_month = s.year_month
GROUP BY 1
