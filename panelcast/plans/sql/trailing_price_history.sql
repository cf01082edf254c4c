SELECT instrument_id, year_month,
       list_filter(list(gold_usd_per_gram) OVER w, lambda x: x IS NOT NULL) AS history,
       CAST(len(list_filter(list(gold_usd_per_gram) OVER w, lambda x: x IS NOT NULL)) AS INTEGER) AS n_prices
FROM panel
WINDOW w AS (PARTITION BY instrument_id ORDER BY year_month ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
