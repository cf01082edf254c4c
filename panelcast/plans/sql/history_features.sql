SELECT instrument_id, year_month,
       lp - ln(CASE WHEN n >= 2 THEN q1 ELSE p END) AS gold_return_1m,
       lp - ln(CASE WHEN n >= 4 THEN q3 WHEN n >= 2 THEN q1 ELSE p END) AS gold_return_3m,
       lp - ln(CASE WHEN n >= 7 THEN q6 WHEN n >= 4 THEN q3 WHEN n >= 2 THEN q1 ELSE p END) AS gold_return_6m,
       lp - ln(CASE WHEN n >= 13 THEN q12 WHEN n >= 7 THEN q6 WHEN n >= 4 THEN q3 WHEN n >= 2 THEN q1 ELSE p END) AS gold_return_12m,
       ma3 / p AS gold_ma3_ratio,
       CASE WHEN n >= 3 THEN vol ELSE 0.02 END AS gold_volatility_3m
FROM (
    SELECT instrument_id, year_month, gold_usd_per_gram AS p, lp, least(rn, 13) AS n,
           lag(gold_usd_per_gram, 1) OVER w AS q1, lag(gold_usd_per_gram, 3) OVER w AS q3,
           lag(gold_usd_per_gram, 6) OVER w AS q6, lag(gold_usd_per_gram, 12) OVER w AS q12,
           avg(gold_usd_per_gram) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3,
           stddev_samp(gold_return_1m) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS vol
    FROM panel_returns
    WINDOW w AS (PARTITION BY instrument_id ORDER BY year_month)
)
