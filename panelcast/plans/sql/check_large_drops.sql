SELECT instrument_id,
       count(*) FILTER (WHERE pct < -50) AS observed,
       min(pct) AS worst_pct,
       count(*) FILTER (WHERE pct < -50) = 0 AS passed
FROM (SELECT instrument_id, (gold_usd_per_gram / nullif(p1, 0) - 1) * 100 AS pct FROM panel_steps)
GROUP BY 1
