SELECT instrument_id, year_month,
       abs(gold_usd_per_gram - p1) AS abs_change,
       (gold_usd_per_gram / nullif(p1, 0) - 1) * 100 AS pct_change
FROM panel_steps
