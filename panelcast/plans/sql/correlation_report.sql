SELECT instrument_id, variable,
       sxy / nullif(sqrt(sxx * syy), 0) AS correlation,
       n_pairs
FROM (
    SELECT instrument_id, 'cpi_yoy' AS variable, regr_sxy(lp, cpi_yoy) AS sxy, regr_sxx(lp, cpi_yoy) AS sxx,
           regr_syy(lp, cpi_yoy) AS syy, regr_count(lp, cpi_yoy) AS n_pairs
    FROM panel_steps GROUP BY 1
    UNION ALL
    SELECT instrument_id, 'real_rate', regr_sxy(lp, fedfunds - cpi_yoy), regr_sxx(lp, fedfunds - cpi_yoy),
           regr_syy(lp, fedfunds - cpi_yoy), regr_count(lp, fedfunds - cpi_yoy)
    FROM panel_steps GROUP BY 1
    UNION ALL
    SELECT instrument_id, 'fedfunds', regr_sxy(lp, fedfunds), regr_sxx(lp, fedfunds),
           regr_syy(lp, fedfunds), regr_count(lp, fedfunds)
    FROM panel_steps GROUP BY 1
)
