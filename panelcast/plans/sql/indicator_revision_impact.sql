SELECT coalesce(a.series_id, b.series_id) AS series_id, coalesce(a.year_month, b.year_month) AS year_month,
       a.value AS first_value, b.value AS last_value,
       (b.value / nullif(a.value, 0) - 1) * 100 AS change_pct
FROM monthly_values a
FULL JOIN (
    SELECT series_id, year_month,
           coalesce(value,
                    last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY year_month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS value
    FROM (
        SELECT series_id, strftime(obs_time, '%Y-%m') AS year_month,
               CASE WHEN grain_class = 'monthly' THEN avg(value)
                    ELSE arg_min(value, obs_time) FILTER (WHERE value IS NOT NULL) END AS value
        FROM (
            SELECT o.*, c.grain_class,
                   row_number() OVER (PARTITION BY o.series_id, obs_time ORDER BY loaded_at DESC, line_no DESC) AS back
            FROM obs_valid o JOIN catalog c ON c.series_id = o.series_id
            WHERE c.grain_class IS NOT NULL
        )
        WHERE back = 1
        GROUP BY series_id, year_month, grain_class
        HAVING grain_class = 'monthly' OR count(value) > 0
    )
) b ON a.series_id = b.series_id AND a.year_month = b.year_month
WHERE (a.value IS NULL) <> (b.value IS NULL)
   OR abs(a.value - b.value) > 1e-9 * greatest(abs(a.value), abs(b.value))
