SELECT instrument_id,
       min(year_month) AS first_month,
       max(year_month) AS last_month,
       min(year_month) <= '1975-01' AND max(year_month) >= '2025-12' AS passed,
       datediff('month', strptime(min(year_month) || '-01', '%Y-%m-%d'), strptime(max(year_month) || '-01', '%Y-%m-%d'))
         + 1 - count(DISTINCT year_month) AS inner_gaps
FROM panel
GROUP BY 1
