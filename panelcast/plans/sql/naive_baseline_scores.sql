SELECT 'Naive Baseline' AS model, s.split, count(*) AS n_rows,
       sqrt(avg(power(p.gold_usd_per_gram * exp(s.gold_return_next) - p.gold_usd_per_gram, 2))) AS rmse,
       avg(abs(p.gold_usd_per_gram * exp(s.gold_return_next) - p.gold_usd_per_gram)) AS mae,
       1 - sum(power(s.gold_return_next, 2)) / nullif(sum(power(s.gold_return_next - m.mean_label, 2)), 0) AS r2
FROM splits s
LEFT JOIN panel p ON p.instrument_id = s.instrument_id AND p.year_month = s.year_month
JOIN (SELECT split, avg(gold_return_next) AS mean_label FROM splits GROUP BY 1) m ON m.split = s.split
GROUP BY 1, 2
