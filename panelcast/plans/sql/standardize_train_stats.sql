SELECT 1 AS feature_order, 'gold_return_1m' AS feature, avg(gold_return_1m) AS mean, stddev_pop(gold_return_1m) AS std FROM splits WHERE split = 'train'
UNION ALL
SELECT 2 AS feature_order, 'gold_return_3m' AS feature, avg(gold_return_3m) AS mean, stddev_pop(gold_return_3m) AS std FROM splits WHERE split = 'train'
UNION ALL
SELECT 3 AS feature_order, 'gold_return_6m' AS feature, avg(gold_return_6m) AS mean, stddev_pop(gold_return_6m) AS std FROM splits WHERE split = 'train'
UNION ALL
SELECT 4 AS feature_order, 'gold_return_12m' AS feature, avg(gold_return_12m) AS mean, stddev_pop(gold_return_12m) AS std FROM splits WHERE split = 'train'
UNION ALL
SELECT 5 AS feature_order, 'gold_ma3_ratio' AS feature, avg(gold_ma3_ratio) AS mean, stddev_pop(gold_ma3_ratio) AS std FROM splits WHERE split = 'train'
UNION ALL
SELECT 6 AS feature_order, 'gold_volatility_3m' AS feature, avg(gold_volatility_3m) AS mean, stddev_pop(gold_volatility_3m) AS std FROM splits WHERE split = 'train'
UNION ALL
SELECT 7 AS feature_order, 'real_rate' AS feature, avg(real_rate) AS mean, stddev_pop(real_rate) AS std FROM splits WHERE split = 'train'
UNION ALL
SELECT 8 AS feature_order, 'real_rate_lag1' AS feature, avg(real_rate_lag1) AS mean, stddev_pop(real_rate_lag1) AS std FROM splits WHERE split = 'train'
UNION ALL
SELECT 9 AS feature_order, 'fedfunds_lag1' AS feature, avg(fedfunds_lag1) AS mean, stddev_pop(fedfunds_lag1) AS std FROM splits WHERE split = 'train'
UNION ALL
SELECT 10 AS feature_order, 'cpi_yoy_lag1' AS feature, avg(cpi_yoy_lag1) AS mean, stddev_pop(cpi_yoy_lag1) AS std FROM splits WHERE split = 'train'
UNION ALL
SELECT 11 AS feature_order, 'yield_spread' AS feature, avg(yield_spread) AS mean, stddev_pop(yield_spread) AS std FROM splits WHERE split = 'train'
