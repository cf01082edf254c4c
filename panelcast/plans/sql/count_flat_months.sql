SELECT instrument_id, 'flat_months' AS "check", 'info' AS severity,
       count(*) FILTER (WHERE abs(gold_usd_per_gram - p1) < 0.001) AS observed,
       true AS passed
FROM panel_steps
GROUP BY 1
