-- The panel and feature stages restated in DuckDB SQL, as a chain of named steps.
-- Each query's own file selects from these steps; together they state what the
-- Spark jobs must return, independently of how Spark computes it.
quotes_text AS (
    SELECT instrument_id, loaded_at, line_no,
           regexp_replace(quote_date, '^\s+|\s+$', '', 'g') AS d,
           regexp_replace(replace(replace(regexp_replace(price, '^\s+|\s+$', '', 'g'), ',', ''), '"', ''), '^\s+|\s+$', '', 'g') AS p_txt,
           regexp_replace(replace(replace(regexp_replace(open, '^\s+|\s+$', '', 'g'), ',', ''), '"', ''), '^\s+|\s+$', '', 'g') AS o_txt,
           regexp_replace(replace(replace(regexp_replace(high, '^\s+|\s+$', '', 'g'), ',', ''), '"', ''), '^\s+|\s+$', '', 'g') AS h_txt,
           regexp_replace(replace(replace(regexp_replace(low, '^\s+|\s+$', '', 'g'), ',', ''), '"', ''), '^\s+|\s+$', '', 'g') AS l_txt
    FROM quote_rows
),
quotes_typed AS (
    SELECT instrument_id, loaded_at, line_no,
           CASE WHEN regexp_full_match(d, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN CAST(try_strptime(d, '%m-%d-%Y') AS DATE) END AS quote_date,
           CASE WHEN regexp_full_match(p_txt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(p_txt AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(o_txt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(o_txt AS DOUBLE) END AS open,
           CASE WHEN regexp_full_match(h_txt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(h_txt AS DOUBLE) END AS high,
           CASE WHEN regexp_full_match(l_txt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(l_txt AS DOUBLE) END AS low
    FROM quotes_text
),
quotes_inside AS (
    SELECT *,
           coalesce(open > 50 AND open < 5000, false) AS o_in,
           coalesce(high > 50 AND high < 5000, false) AS h_in,
           coalesce(low > 50 AND low < 5000, false) AS l_in
    FROM quotes_typed
),
quotes_fallback AS (
    SELECT instrument_id, quote_date, price, open, high, low, loaded_at, line_no,
           (CASE WHEN o_in THEN open ELSE 0 END + CASE WHEN h_in THEN high ELSE 0 END + CASE WHEN l_in THEN low ELSE 0 END)
             / nullif(o_in::int + h_in::int + l_in::int, 0) AS fallback_price
    FROM quotes_inside
),
quotes_repaired AS (
    SELECT instrument_id, quote_date, price, open, high, low, fallback_price,
           CASE WHEN quote_date IS NULL THEN NULL
                WHEN price IS NULL THEN fallback_price
                WHEN (year(quote_date) < 2000 AND price BETWEEN 50 AND 2000)
                  OR (year(quote_date) >= 2000 AND price BETWEEN 200 AND 5000) THEN price
                WHEN (year(quote_date) < 2000 AND fallback_price BETWEEN 50 AND 2000)
                  OR (year(quote_date) >= 2000 AND fallback_price BETWEEN 200 AND 5000) THEN fallback_price
           END AS repaired_price,
           loaded_at, line_no
    FROM quotes_fallback
),
clean_quotes AS (
    SELECT * FROM quotes_repaired WHERE quote_date IS NOT NULL
),
target_mean AS (
    SELECT instrument_id, strftime(quote_date, '%Y-%m') AS year_month, avg(repaired_price) AS m
    FROM clean_quotes GROUP BY 1, 2
),
target_pos AS (
    SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY year_month) AS i FROM target_mean
),
target_nb AS (
    SELECT *,
           last_value(CASE WHEN m IS NOT NULL THEN i END IGNORE NULLS) OVER past AS i0,
           last_value(m IGNORE NULLS) OVER past AS v0,
           first_value(CASE WHEN m IS NOT NULL THEN i END IGNORE NULLS) OVER ahead AS i1,
           first_value(m IGNORE NULLS) OVER ahead AS v1
    FROM target_pos
    WINDOW past AS (PARTITION BY instrument_id ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           ahead AS (PARTITION BY instrument_id ORDER BY year_month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
target AS (
    SELECT instrument_id, year_month,
           coalesce(m, v0 + (v1 - v0) * (i - i0) / nullif(i1 - i0, 0), v0, v1) / 31.1035 AS gold_usd_per_gram,
           m IS NULL AS imputed
    FROM target_nb
    WHERE coalesce(m, v0, v1) IS NOT NULL
),
obs_text AS (
    SELECT series_id, value, loaded_at, line_no,
           regexp_replace(observation_date, '^\s+|\s+$', '', 'g') AS t
    FROM indicator_obs
),
obs_parsed AS (
    SELECT series_id,
           coalesce(
             CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP) END,
             CASE WHEN regexp_full_match(t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(t, '%d-%m-%Y') AS TIMESTAMP) END,
             CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END
           ) AS obs_time,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           loaded_at, line_no
    FROM obs_text
),
obs_valid AS (
    SELECT * FROM obs_parsed WHERE obs_time IS NOT NULL
),
dedup AS (
    SELECT series_id, obs_time, value FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, obs_time ORDER BY loaded_at, line_no) AS rn
        FROM obs_valid
    ) WHERE rn = 1
),
catalog AS (
    SELECT series_id, regexp_replace(code, '^\s+|\s+$', '', 'g') AS code, concept, economy_id,
           CASE WHEN g LIKE 'monthly%' THEN 'monthly'
                WHEN g LIKE 'daily%' THEN 'daily'
                WHEN g LIKE 'intraday%' THEN 'intraday' END AS grain_class
    FROM (SELECT *, lower(regexp_replace(grain, '^\s+|\s+$', '', 'g')) AS g FROM indicator_series)
),
obs_class AS (
    SELECT d.series_id, d.obs_time, d.value, c.grain_class, strftime(d.obs_time, '%Y-%m') AS year_month
    FROM dedup d JOIN catalog c ON c.series_id = d.series_id
    WHERE c.grain_class IS NOT NULL
),
mv_raw AS (
    SELECT series_id, year_month, avg(value) AS value
    FROM obs_class WHERE grain_class = 'monthly' GROUP BY 1, 2
    UNION ALL
    SELECT series_id, year_month, arg_min(value, obs_time) AS value
    FROM obs_class WHERE grain_class <> 'monthly' AND value IS NOT NULL GROUP BY 1, 2
),
monthly_values AS (
    SELECT series_id, year_month,
           coalesce(value,
                    last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY year_month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS value
    FROM mv_raw
),
links AS (
    SELECT instrument_id, role, min(series_id) AS series_id
    FROM panel_inputs
    WHERE role IN ('cpi', 'fedfunds', 'usd_inr', 'usd_aud', 'usd_cad', 'usd_jpy', 'usd_chf', 'usd_gbp', 'treasury_10y')
    GROUP BY 1, 2
),
ind_long AS (
    SELECT l.instrument_id, l.role, m.year_month, m.value
    FROM links l JOIN monthly_values m ON m.series_id = l.series_id
),
aligned AS (
    SELECT t.instrument_id, t.year_month, t.gold_usd_per_gram,
           max(CASE WHEN i.role = 'cpi' THEN i.value END) AS cpi,
           max(CASE WHEN i.role = 'fedfunds' THEN i.value END) AS fedfunds,
           max(CASE WHEN i.role = 'usd_inr' THEN i.value END) AS usd_inr,
           max(CASE WHEN i.role = 'usd_aud' THEN i.value END) AS usd_aud,
           max(CASE WHEN i.role = 'usd_cad' THEN i.value END) AS usd_cad,
           max(CASE WHEN i.role = 'usd_jpy' THEN i.value END) AS usd_jpy,
           max(CASE WHEN i.role = 'usd_chf' THEN i.value END) AS usd_chf,
           max(CASE WHEN i.role = 'usd_gbp' THEN i.value END) AS usd_gbp,
           max(CASE WHEN i.role = 'treasury_10y' THEN i.value END) AS treasury_10y
    FROM target t LEFT JOIN ind_long i ON i.instrument_id = t.instrument_id AND i.year_month = t.year_month
    GROUP BY 1, 2, 3
),
calendar AS (
    SELECT instrument_id, strftime(m, '%Y-%m') AS year_month FROM (
        SELECT instrument_id, unnest(generate_series(TIMESTAMP '1975-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS m
        FROM (SELECT DISTINCT instrument_id FROM aligned WHERE year_month BETWEEN '1975-01' AND '2025-12')
    )
),
completed AS (
    SELECT c.instrument_id, c.year_month, a.gold_usd_per_gram, a.cpi, a.fedfunds, a.usd_inr, a.usd_aud,
           a.usd_cad, a.usd_jpy, a.usd_chf, a.usd_gbp, a.treasury_10y, a.year_month IS NULL AS added
    FROM calendar c LEFT JOIN aligned a ON a.instrument_id = c.instrument_id AND a.year_month = c.year_month
),
filled AS (
    SELECT instrument_id, year_month,
           coalesce(gold_usd_per_gram, first_value(gold_usd_per_gram IGNORE NULLS) OVER ahead, last_value(gold_usd_per_gram IGNORE NULLS) OVER past) AS gold_usd_per_gram,
           coalesce(cpi, last_value(cpi IGNORE NULLS) OVER past, first_value(cpi IGNORE NULLS) OVER ahead) AS cpi,
           coalesce(fedfunds, last_value(fedfunds IGNORE NULLS) OVER past, first_value(fedfunds IGNORE NULLS) OVER ahead) AS fedfunds,
           coalesce(usd_inr, last_value(usd_inr IGNORE NULLS) OVER past, first_value(usd_inr IGNORE NULLS) OVER ahead) AS usd_inr,
           coalesce(usd_aud, last_value(usd_aud IGNORE NULLS) OVER past, first_value(usd_aud IGNORE NULLS) OVER ahead) AS usd_aud,
           coalesce(usd_cad, last_value(usd_cad IGNORE NULLS) OVER past, first_value(usd_cad IGNORE NULLS) OVER ahead) AS usd_cad,
           coalesce(usd_jpy, last_value(usd_jpy IGNORE NULLS) OVER past, first_value(usd_jpy IGNORE NULLS) OVER ahead) AS usd_jpy,
           coalesce(usd_chf, last_value(usd_chf IGNORE NULLS) OVER past, first_value(usd_chf IGNORE NULLS) OVER ahead) AS usd_chf,
           coalesce(usd_gbp, last_value(usd_gbp IGNORE NULLS) OVER past, first_value(usd_gbp IGNORE NULLS) OVER ahead) AS usd_gbp,
           coalesce(treasury_10y, last_value(treasury_10y IGNORE NULLS) OVER past, first_value(treasury_10y IGNORE NULLS) OVER ahead) AS treasury_10y,
           gold_usd_per_gram IS NULL AS target_filled
    FROM completed
    WINDOW past AS (PARTITION BY instrument_id ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           ahead AS (PARTITION BY instrument_id ORDER BY year_month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
sparse_flags AS (
    SELECT *,
           (1 + (gold_usd_per_gram IS NOT NULL)::int + (cpi IS NOT NULL)::int + (fedfunds IS NOT NULL)::int
              + (usd_inr IS NOT NULL)::int + (usd_aud IS NOT NULL)::int + (usd_cad IS NOT NULL)::int
              + (usd_jpy IS NOT NULL)::int + (usd_chf IS NOT NULL)::int + (usd_gbp IS NOT NULL)::int
              + (treasury_10y IS NOT NULL)::int) >= 6 AS kept
    FROM filled
),
panel AS (
    SELECT instrument_id, year_month, gold_usd_per_gram, cpi, fedfunds, usd_inr, usd_aud, usd_cad,
           usd_jpy, usd_chf, usd_gbp, treasury_10y
    FROM sparse_flags WHERE kept
),
panel_steps AS (
    SELECT *,
           CASE WHEN gold_usd_per_gram > 0 THEN ln(gold_usd_per_gram) END AS lp,
           lag(gold_usd_per_gram, 1) OVER w AS p1,
           (cpi / nullif(lag(cpi, 12) OVER w, 0) - 1) * 100 AS cpi_yoy,
           row_number() OVER w AS rn
    FROM panel
    WINDOW w AS (PARTITION BY instrument_id ORDER BY year_month)
),
panel_returns AS (
    SELECT *,
           lp - lag(lp, 1) OVER w AS gold_return_1m,
           lp - lag(lp, 3) OVER w AS gold_return_3m,
           lp - lag(lp, 6) OVER w AS gold_return_6m,
           lp - lag(lp, 12) OVER w AS gold_return_12m,
           avg(gold_usd_per_gram) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS gold_ma3,
           fedfunds - cpi_yoy AS real_rate,
           treasury_10y - fedfunds AS yield_spread,
           lead(lp, 1) OVER w - lp AS gold_return_next
    FROM panel_steps
    WINDOW w AS (PARTITION BY instrument_id ORDER BY year_month)
),
panel_features AS (
    SELECT *,
           gold_ma3 / nullif(gold_usd_per_gram, 0) AS gold_ma3_ratio,
           CASE WHEN count(gold_return_1m) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) >= 2
                THEN stddev_samp(gold_return_1m) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS gold_volatility_3m,
           lag(real_rate, 1) OVER w AS real_rate_lag1,
           lag(fedfunds, 1) OVER w AS fedfunds_lag1,
           lag(cpi_yoy, 1) OVER w AS cpi_yoy_lag1
    FROM panel_returns
    WINDOW w AS (PARTITION BY instrument_id ORDER BY year_month)
),
features AS (
    SELECT instrument_id, year_month, gold_return_1m, gold_return_3m, gold_return_6m, gold_return_12m,
           gold_ma3_ratio, gold_volatility_3m, real_rate, real_rate_lag1, fedfunds_lag1, cpi_yoy_lag1,
           yield_spread, gold_return_next
    FROM panel_features
    WHERE gold_return_1m IS NOT NULL AND gold_return_3m IS NOT NULL AND gold_return_6m IS NOT NULL
      AND gold_return_12m IS NOT NULL AND gold_ma3_ratio IS NOT NULL AND gold_volatility_3m IS NOT NULL
      AND real_rate IS NOT NULL AND real_rate_lag1 IS NOT NULL AND fedfunds_lag1 IS NOT NULL
      AND cpi_yoy_lag1 IS NOT NULL AND yield_spread IS NOT NULL AND gold_return_next IS NOT NULL
),
splits AS (
    SELECT *,
           CASE WHEN year_month BETWEEN '1977-01' AND '2019-12' THEN 'train'
                WHEN year_month BETWEEN '2020-01' AND '2022-12' THEN 'validation'
                WHEN year_month BETWEEN '2023-01' AND '2025-12' THEN 'test' END AS split
    FROM features
    WHERE year_month BETWEEN '1977-01' AND '2025-12'
)
