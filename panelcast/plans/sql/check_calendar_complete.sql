SELECT instrument_id,
       count(*) AS rows,
       612 - count(DISTINCT year_month) FILTER (WHERE year_month BETWEEN '1975-01' AND '2025-12') AS missing,
       count(*) = 612 AS passed
FROM panel
GROUP BY 1
