SELECT instrument_id, 'unique_months' AS "check", 'error' AS severity,
       CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS BIGINT) AS observed,
       sum(CASE WHEN n > 1 THEN n ELSE 0 END) = 0 AS passed
FROM (SELECT instrument_id, year_month, count(*) AS n FROM panel GROUP BY 1, 2) GROUP BY 1
UNION ALL
SELECT instrument_id, 'flat_months', 'info', count(*) FILTER (WHERE abs(gold_usd_per_gram - p1) < 0.001), true
FROM panel_steps GROUP BY 1
UNION ALL
SELECT instrument_id, 'flat_years', 'error', count(*) FILTER (WHERE d = 1), count(*) FILTER (WHERE d = 1) <= 5
FROM (SELECT instrument_id, substr(year_month, 1, 4) AS y, count(DISTINCT gold_usd_per_gram) AS d FROM panel GROUP BY 1, 2) GROUP BY 1
UNION ALL
SELECT instrument_id, 'large_drops', 'error', count(*) FILTER (WHERE pct < -50), count(*) FILTER (WHERE pct < -50) = 0
FROM (SELECT instrument_id, (gold_usd_per_gram / nullif(p1, 0) - 1) * 100 AS pct FROM panel_steps) GROUP BY 1
UNION ALL
SELECT i.instrument_id, 'low_variation', 'warning', coalesce(v.failed, 0), coalesce(v.failed, 0) = 0
FROM (SELECT DISTINCT instrument_id FROM panel) i
LEFT JOIN (
    SELECT instrument_id, count(*) FILTER (WHERE NOT ok) AS failed FROM (
        SELECT instrument_id, range_name, count(DISTINCT gold_usd_per_gram) >= 0.8 * count(*) AS ok
        FROM (
            SELECT *, CASE WHEN year_month BETWEEN '2017-01' AND '2019-12' THEN '2017-2019'
                           WHEN year_month BETWEEN '2020-01' AND '2022-12' THEN '2020-2022'
                           WHEN year_month BETWEEN '2023-01' AND '2025-12' THEN '2023-2025' END AS range_name
            FROM panel
        ) WHERE range_name IS NOT NULL GROUP BY 1, 2
    ) GROUP BY 1
) v ON v.instrument_id = i.instrument_id
UNION ALL
SELECT instrument_id, 'price_floor', 'error', count(*) FILTER (WHERE gold_usd_per_gram < 1), count(*) FILTER (WHERE gold_usd_per_gram < 1) = 0
FROM panel GROUP BY 1
UNION ALL
SELECT instrument_id, 'row_count', 'warning', count(*), count(*) = 612
FROM panel GROUP BY 1
UNION ALL
SELECT instrument_id, 'span', 'error',
       CASE WHEN min(year_month) > '1975-01' OR max(year_month) < '2025-12' THEN 1 ELSE 0 END,
       NOT (min(year_month) > '1975-01' OR max(year_month) < '2025-12')
FROM panel GROUP BY 1
