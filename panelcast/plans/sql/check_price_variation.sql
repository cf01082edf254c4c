SELECT instrument_id, range_name,
       count(*) AS rows,
       count(DISTINCT gold_usd_per_gram) AS distinct_prices,
       count(DISTINCT gold_usd_per_gram) >= 0.8 * count(*) AS passed
FROM (
    SELECT *, CASE WHEN year_month BETWEEN '2017-01' AND '2019-12' THEN '2017-2019'
                   WHEN year_month BETWEEN '2020-01' AND '2022-12' THEN '2020-2022'
                   WHEN year_month BETWEEN '2023-01' AND '2025-12' THEN '2023-2025' END AS range_name
    FROM panel
)
WHERE range_name IS NOT NULL
GROUP BY 1, 2
