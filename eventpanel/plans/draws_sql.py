"""Reference SQL for the queries on MCMC draws."""

POST_WARMUP_DRAWS_SQL = "SELECT * REPLACE (if(isfinite(value), value, NULL) AS value) FROM draws WHERE NOT warmup"

VALID_DRAWS_SQL = "SELECT * FROM draws WHERE NOT warmup AND isfinite(value)"

SLOPE_DRAWS_SQL = rf"""
SELECT fit_id, variable, chain, iteration, regexp_extract(variable, '[0-9]+')::INT AS firm_index, ticker, value
FROM ({POST_WARMUP_DRAWS_SQL}) WHERE regexp_full_match(variable, 'b\[[0-9]{{1,9}},2\]')
"""

WIDE_DRAWS_SQL = f"""
SELECT fit_id, chain, iteration, row_number() OVER (PARTITION BY fit_id ORDER BY chain, iteration) AS draw,
       max(value) FILTER (variable = 'a0') AS a0, max(value) FILTER (variable = 'a1') AS a1,
       max(value) FILTER (variable = 'sigma') AS sigma, max(value) FILTER (variable = 'lp__') AS lp
FROM ({POST_WARMUP_DRAWS_SQL})
WHERE model IN ('simple_vweak', 'simple_wkinfo') AND variable IN ('a0', 'a1', 'sigma', 'lp__')
GROUP BY fit_id, chain, iteration
"""

DRAW_SUMMARIES_SQL = f"""
SELECT fit_id, variable, count(*) AS n, avg(value) AS mean, median(value) AS median, stddev_samp(value) AS sd,
       1.4826 * mad(value) AS mad, quantile_cont(value, 0.05) AS q5, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.75) AS q75, quantile_cont(value, 0.95) AS q95
FROM ({VALID_DRAWS_SQL}) GROUP BY ALL
"""

CREDIBLE_INTERVALS_SQL = f"""
SELECT fit_id, variable, count(*) AS n, quantile_cont(value, 0.05) AS q5, quantile_cont(value, 0.95) AS q95,
       q95 - q5 AS width, count(*) FILTER (value <= 0) / count(*) AS prob_nonpositive
FROM ({VALID_DRAWS_SQL}) GROUP BY fit_id, variable
"""

PRIOR_DENSITIES_SQL = f"""
WITH scored AS (
    SELECT *, if(variable = 'a1' AND model = 'simple_wkinfo', 4, 100) AS sd,
           CASE WHEN variable != 'sigma' THEN -pow(value / sd, 2) / 2 - ln(sd * sqrt(2 * pi()))
                WHEN value >= 0 THEN -value / 21 - ln(21) END AS log_density
    FROM ({VALID_DRAWS_SQL})
    WHERE model IN ('simple_vweak', 'simple_wkinfo') AND variable IN ('a0', 'a1', 'sigma')
)
SELECT fit_id, chain, iteration, variable, value, coalesce(exp(log_density), 0) AS density, log_density FROM scored
"""

YEAR_EFFECTS_SQL = rf"""
WITH RECURSIVE shocks AS (
    SELECT fit_id, chain, iteration, regexp_extract(variable, '[0-9]+')::INT AS period, value AS z
    FROM ({POST_WARMUP_DRAWS_SQL}) WHERE regexp_full_match(variable, 'z_t\[[1-9][0-9]{{0,8}}\]')
), process AS (
    SELECT fit_id, chain, iteration, max(value) FILTER (variable = 'rho' AND abs(value) < 1) AS rho,
           max(value) FILTER (variable = 'sig_t') AS sig_t
    FROM ({POST_WARMUP_DRAWS_SQL}) GROUP BY ALL
), effects AS (
    SELECT fit_id, chain, iteration, period, rho, sig_t, sig_t * z / sqrt(1 - rho * rho) AS b_t
    FROM shocks JOIN process USING (fit_id, chain, iteration) WHERE period = 1
    UNION ALL
    SELECT fit_id, chain, iteration, shocks.period, rho, sig_t, rho * b_t + sig_t * z
    FROM effects JOIN shocks USING (fit_id, chain, iteration) WHERE shocks.period = effects.period + 1
)
SELECT fit_id, chain, iteration, period, b_t FROM shocks LEFT JOIN effects USING (fit_id, chain, iteration, period)
"""

NONCENTRED_FIRM_EFFECTS_SQL = rf"""
WITH kept AS ({POST_WARMUP_DRAWS_SQL}), shared AS (
    SELECT fit_id, chain, iteration,
           max(value) FILTER (variable = 'mu_b[1]') AS mu1, max(value) FILTER (variable = 'mu_b[2]') AS mu2,
           max(value) FILTER (variable = 'tau[1]') AS tau1, max(value) FILTER (variable = 'tau[2]') AS tau2,
           max(value) FILTER (variable = 'L_Omega[2,1]' AND abs(value) <= 1) AS r
    FROM kept GROUP BY ALL
), firsts AS (
    SELECT fit_id, chain, iteration, regexp_extract(variable, ',([0-9]+)', 1)::INT AS firm_index, ticker, value AS z1,
           replace(variable, 'z[1,', 'z[2,') AS partner
    FROM kept WHERE regexp_full_match(variable, 'z\[1,[1-9][0-9]{{0,8}}\]')
)
SELECT fit_id, chain, iteration, firm_index, ticker, mu1 + tau1 * z1 AS intercept,
       mu2 + tau2 * (r * z1 + sqrt(1 - r * r) * z2) AS slope
FROM firsts
JOIN shared USING (fit_id, chain, iteration)
LEFT JOIN (SELECT fit_id, chain, iteration, variable AS partner, value AS z2 FROM kept)
    USING (fit_id, chain, iteration, partner)
"""

POSTERIOR_PREDICTIONS_SQL = rf"""
WITH terms AS (
    SELECT fit_id, chain, iteration, ticker, regexp_extract(variable, '[0-9]+') AS firm, variable, value
    FROM ({VALID_DRAWS_SQL}) WHERE regexp_full_match(variable, 'b\[[0-9]+,[12]\]')
), predictions AS (
    SELECT fit_id, event_id, ticker, intercepts.value + slopes.value * earn_surp AS predicted
    FROM terms intercepts
    JOIN terms slopes USING (fit_id, chain, iteration, ticker, firm)
    JOIN event_panel USING (ticker)
    WHERE intercepts.variable LIKE '%,1]' AND slopes.variable LIKE '%,2]' AND isfinite(earn_surp)
)
SELECT fit_id, event_id, ticker, count(*) AS n_draws, avg(predicted) AS posterior_mean,
       median(predicted) AS posterior_median, stddev_samp(predicted) AS posterior_sd,
       quantile_cont(predicted, 0.05) AS q5, quantile_cont(predicted, 0.25) AS q25,
       quantile_cont(predicted, 0.75) AS q75, quantile_cont(predicted, 0.95) AS q95
FROM predictions GROUP BY ALL
"""
