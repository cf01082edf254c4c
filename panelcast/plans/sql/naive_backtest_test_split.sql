SELECT s.instrument_id, s.year_month,
       strftime(strptime(s.year_month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, '%Y-%m') AS target_month,
       p.gold_usd_per_gram * exp(s.gold_return_next) AS actual,
       p.gold_usd_per_gram AS predicted,
       p.gold_usd_per_gram * exp(s.gold_return_next) - p.gold_usd_per_gram AS error
FROM splits s
LEFT JOIN panel p ON p.instrument_id = s.instrument_id AND p.year_month = s.year_month
WHERE s.split = 'test'
