SELECT instrument_id, 'unique_months' AS "check", 'error' AS severity,
       CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS BIGINT) AS observed,
       sum(CASE WHEN n > 1 THEN n ELSE 0 END) = 0 AS passed
FROM (SELECT instrument_id, year_month, count(*) AS n FROM panel GROUP BY 1, 2)
GROUP BY 1
