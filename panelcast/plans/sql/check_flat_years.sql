SELECT instrument_id, 'flat_years' AS "check", 'error' AS severity,
       count(*) FILTER (WHERE d = 1) AS observed,
       count(*) FILTER (WHERE d = 1) <= 5 AS passed
FROM (SELECT instrument_id, substr(year_month, 1, 4) AS y, count(DISTINCT gold_usd_per_gram) AS d FROM panel GROUP BY 1, 2)
GROUP BY 1
