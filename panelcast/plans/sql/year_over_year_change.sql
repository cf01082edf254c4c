SELECT instrument_id, year_month, cpi_yoy,
       (gold_usd_per_gram / nullif(lag(gold_usd_per_gram, 12) OVER w, 0) - 1) * 100 AS gold_yoy
FROM panel_steps
WINDOW w AS (PARTITION BY instrument_id ORDER BY year_month)
