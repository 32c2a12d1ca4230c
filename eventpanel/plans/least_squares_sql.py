"""SQL implementations of the least-squares queries."""

from eventpanel.plans.events_sql import VALID_EVENTS_SQL

# Requires a relation named `samples`. Fits an OLS regression of y on x for each sample_id.
OLS_FITS_SQL = """
SELECT sample_id, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       mean_y - coalesce(slope, 0) * mean_x AS intercept,
       syy - coalesce(slope, 0) * regr_sxy(y, x) AS rss,
       n - if(slope IS NULL, 1, 2) AS df,
       if(df > 0 AND min(y) < max(y) AND rss > 1e-10 * syy, rss / df, NULL) AS noise,
       if(slope IS NULL, NULL, sqrt(noise / sxx)) AS slope_error,
       sqrt(noise * (1 / n + if(slope IS NULL, 0, mean_x * mean_x / sxx))) AS intercept_error
FROM samples GROUP BY sample_id
"""

# Two-sided p-value of a t-statistic with df degrees of freedom, using the series in section 26.7 of
# Abramowitz and Stegun (1964). Sums the leading terms near 0 and the series remainder in the tails.
T_SERIES_TERM_SQL = """
lambda m: exp(lgamma((m + 1) / 2) - lgamma(m / 2 + 1) - m / 2 * ln(1 + statistic * statistic / df))
          * abs(statistic) / sqrt(pi() * (df + statistic * statistic))
"""
T_PROBABILITY_SQL = f"""
CASE WHEN abs(statistic) <= 3
     THEN 1 - df % 2 * 2 / pi() * atan(abs(statistic) / sqrt(df))
            - coalesce(list_sum(list_transform(range(df % 2, df - 1, 2), {T_SERIES_TERM_SQL})), 0)
     WHEN abs(statistic) > 3
     THEN list_sum(list_transform(range(df, 10 * df + 100, 2), {T_SERIES_TERM_SQL})) END
"""

# Requires a relation named `samples`.
COEFFICIENT_TESTS_SQL = f"""
WITH lines AS ({OLS_FITS_SQL}), terms AS (
    SELECT sample_id, 'intercept' AS term, n, df, intercept AS estimate, intercept_error AS std_error FROM lines
    UNION ALL SELECT sample_id, 'slope', n, df, slope, slope_error FROM lines
)
SELECT sample_id, term, n, estimate, std_error, statistic, {T_PROBABILITY_SQL} AS p_value
FROM (SELECT *, estimate / std_error AS statistic FROM terms)
"""

CENTRED_EVENTS_SQL = f"SELECT * REPLACE (x - avg(x) OVER () AS x, y - avg(y) OVER () AS y) FROM ({VALID_EVENTS_SQL})"

FIRM_LINES_SQL = f"""
WITH samples AS (SELECT ticker AS sample_id, x, y FROM ({VALID_EVENTS_SQL}))
SELECT sample_id AS ticker, * EXCLUDE (sample_id) FROM ({OLS_FITS_SQL})
"""

POOLED_COEFFICIENTS_SQL = f"""
WITH samples AS (SELECT 0 AS sample_id, x, y FROM ({CENTRED_EVENTS_SQL}))
SELECT * EXCLUDE (sample_id) FROM ({COEFFICIENT_TESTS_SQL})
"""

FIRM_COEFFICIENTS_SQL = f"""
WITH samples AS (SELECT ticker AS sample_id, x, y FROM ({CENTRED_EVENTS_SQL}))
SELECT sample_id AS ticker, * EXCLUDE (sample_id) FROM ({COEFFICIENT_TESTS_SQL})
"""

YEARLY_SLOPES_SQL = f"""
WITH samples AS (SELECT ea_year AS sample_id, x, y FROM ({VALID_EVENTS_SQL}))
SELECT sample_id AS ea_year, sample_id - min(sample_id) OVER () + 1 AS year_id, * EXCLUDE (sample_id, term)
FROM ({COEFFICIENT_TESTS_SQL}) WHERE term = 'slope'
"""

FITTED_VALUES_SQL = f"""
SELECT event_id, ticker, y - avg(y) OVER () AS ret_dm,
       intercept + coalesce(slope, 0) * x - avg(y) OVER () AS fitted, ret_dm - fitted AS residual
FROM ({VALID_EVENTS_SQL}) JOIN ({FIRM_LINES_SQL}) USING (ticker)
"""

SLOPE_TESTS_SQL = f"""
WITH tests AS (
    SELECT ticker, null_value, df, slope AS estimate, slope_error AS std_error,
           (slope - null_value) / slope_error AS statistic
    FROM ({FIRM_LINES_SQL}), (VALUES (0), (2)) hypotheses(null_value) WHERE slope_error IS NOT NULL
)
SELECT * EXCLUDE (p), if(statistic >= 0, p / 2, 1 - p / 2) AS p_upper, p AS p_two_sided
FROM (SELECT *, {T_PROBABILITY_SQL} AS p FROM tests)
"""

SAMPLING_VARIATION_SQL = " UNION ALL ".join(f"""
    SELECT '{param}' AS param, count(*) AS n_samples, min({value}) AS minimum, quantile_cont({value}, 0.25) AS q25,
           median({value}) AS median, avg({value}) AS mean, quantile_cont({value}, 0.75) AS q75,
           max({value}) AS maximum, stddev_samp({value}) AS sd
    FROM ({FIRM_LINES_SQL}) WHERE slope IS NOT NULL
    """ for param, value in (("a0", "intercept"), ("a1", "slope")))

LABELLED_COEFFICIENTS_SQL = f"""
SELECT ticker, intercept AS a0, slope AS a1,
       '(' || printf('%.1f', round_even(round(a0, 9), 1) + 0) || ','
           || coalesce(printf('%.1f', round_even(round(a1, 9), 1) + 0), 'NA') || ')' AS label,
       ticker = min(ticker) OVER () AS first_sample
FROM ({FIRM_LINES_SQL})
"""

LIKELIHOOD_PROFILE_SQL = f"""
SELECT ticker, point::INT AS point, a1,
       sum(-ln(2 * pi() * rss / (n - 1)) / 2 - pow(y - intercept - a1 * x, 2) / (2 * rss / (n - 1))) AS loglik
FROM ({VALID_EVENTS_SQL}) JOIN ({FIRM_LINES_SQL}) USING (ticker),
     (SELECT point, -20 + 50 * point / 999 AS a1 FROM range(1000) grid(point))
WHERE slope_error IS NOT NULL
GROUP BY ALL
"""

INFLUENCE_SQL = f"""
SELECT event_id, ticker, 1 / n + pow(x - mean_x, 2) / sxx AS leverage,
       if(1 - leverage < 1e-8, NULL, (y - intercept - slope * x) / sqrt(noise * (1 - leverage))) AS std_residual,
       std_residual * std_residual * leverage / (2 * (1 - leverage)) AS cooks_distance
FROM ({VALID_EVENTS_SQL}) JOIN ({FIRM_LINES_SQL}) USING (ticker)
WHERE slope_error IS NOT NULL
"""

HOLDOUT_ERRORS_SQL = f"""
WITH samples AS (SELECT ticker AS sample_id, x, y FROM ({VALID_EVENTS_SQL}) WHERE ea_date < DATE '2006-01-01')
SELECT ticker, n AS n_train, count(*) AS n_test, slope, avg(abs(y - intercept - coalesce(slope, 0) * x)) AS mae,
       sqrt(avg(pow(y - intercept - coalesce(slope, 0) * x, 2))) AS rmse
FROM ({VALID_EVENTS_SQL}) JOIN ({OLS_FITS_SQL}) ON ticker = sample_id
WHERE ea_date >= DATE '2006-01-01'
GROUP BY ticker, n, slope
"""

OUT_OF_FOLD_PREDICTIONS_SQL = f"""
WITH folded AS (SELECT *, ((event_id % 10 + 10) % 10)::INT AS fold FROM ({CENTRED_EVENTS_SQL})), samples AS (
    SELECT struct_pack(ticker, held_out) AS sample_id, x, y
    FROM folded, range(10) folds(held_out) WHERE fold != held_out
)
SELECT event_id, ticker, fold, n AS n_train, y AS ret_dm, intercept + coalesce(slope, 0) * x AS ols_pred
FROM folded JOIN ({OLS_FITS_SQL}) ON ticker = sample_id.ticker AND fold = sample_id.held_out
"""

FOLD_METRICS_SQL = f"""
SELECT fold, count(*) AS n, avg(abs(ret_dm - ols_pred)) AS mae, sqrt(avg(pow(ret_dm - ols_pred, 2))) AS rmse,
       if(min(ret_dm) < max(ret_dm) AND min(ols_pred) < max(ols_pred), pow(corr(ret_dm, ols_pred), 2), NULL) AS rsq
FROM ({OUT_OF_FOLD_PREDICTIONS_SQL}) GROUP BY fold
"""

WALK_FORWARD_SQL = """
WITH usable AS (
    SELECT event_id, ticker, ea_date, earn_surp AS x, ab_ev_ret AS y FROM skewed_events
    WHERE isfinite(earn_surp) AND isfinite(ab_ev_ret)
)
SELECT own.event_id, own.ticker, own.ea_date, count(past.x) AS n_past,
       if(min(past.x) < max(past.x), regr_slope(past.y, past.x), NULL) AS slope,
       avg(past.y) + coalesce(slope, 0) * (own.x - avg(past.x)) AS ols_pred
FROM usable own LEFT JOIN usable past ON own.ticker = past.ticker AND past.ea_date < own.ea_date
GROUP BY own.event_id, own.ticker, own.ea_date, own.x
"""

# Requires a relation named `scores`.
CLUSTER_SQUARES_SQL = """
SELECT count(*) AS clusters, sum(total * total) * count(*) / nullif(count(*) - 1, 0) AS squares
FROM (SELECT sum(score) AS total FROM scores GROUP BY {})
"""

CLUSTERED_TESTS_SQL = f"""
WITH samples AS (SELECT 0 AS sample_id, * FROM ({VALID_EVENTS_SQL})), line AS ({OLS_FITS_SQL}),
scores AS (SELECT samples.*, (x - mean_x) * (y - intercept - slope * x) AS score FROM samples, line),
firms AS ({CLUSTER_SQUARES_SQL.format("ticker")}), years AS ({CLUSTER_SQUARES_SQL.format("ea_year")}),
ways AS (
    SELECT 'event' AS clustering, * FROM ({CLUSTER_SQUARES_SQL.format("event_id")})
    UNION ALL SELECT 'firm', * FROM firms
    UNION ALL SELECT 'day', * FROM ({CLUSTER_SQUARES_SQL.format("ea_date")})
    UNION ALL SELECT 'year', * FROM years
    UNION ALL
    SELECT 'firm_and_year', least(firms.clusters, years.clusters), firms.squares + years.squares - cells.squares
    FROM firms, years, ({CLUSTER_SQUARES_SQL.format("ticker, ea_year")}) cells
), tests AS (
    SELECT clustering, n, clusters, clusters - 1 AS df, slope AS estimate,
           CASE WHEN squares > 0 AND slope_error > 0 THEN sqrt(squares * (n - 1) / (n - 2)) / sxx END AS std_error,
           estimate / std_error AS statistic
    FROM ways, line
)
SELECT * EXCLUDE (df), {T_PROBABILITY_SQL} AS p_value FROM tests
"""

# Requires a relation named `samples`. Fits y = b0 + b1 x + b2 min(x, 0) for each sample_id. The last
# predictor is first residualised on x; szz is its residual sum of squares.
BAD_NEWS_FITS_SQL = """
SELECT sample_id, count(*) AS n, avg(x) AS mean_x, if(min(x) < max(x), regr_sxx(y, x), NULL) AS sxx,
       regr_sxy(z, x) / sxx AS z_on_x, avg(z) - z_on_x * mean_x AS mean_z,
       if(1 - z_on_x * regr_sxy(z, x) / nullif(regr_sxx(y, z), 0) > 1e-10,
          regr_sxx(y, z) - z_on_x * regr_sxy(z, x), NULL) AS szz,
       (regr_sxy(y, z) - z_on_x * regr_sxy(y, x)) / szz AS b2,
       regr_sxy(y, x) / sxx - coalesce(b2, 0) * z_on_x AS b1,
       avg(y) - coalesce(b1, 0) * mean_x - coalesce(b2, 0) * avg(z) AS b0,
       regr_syy(y, x) - coalesce(b1, 0) * regr_sxy(y, x) - coalesce(b2, 0) * regr_sxy(y, z) AS rss,
       n - list_count([b0, b1, b2]) AS df,
       if(df > 0 AND min(y) < max(y) AND rss > 1e-10 * regr_syy(y, x), rss / df, NULL) AS noise
FROM (SELECT *, least(x, 0) AS z FROM samples) GROUP BY sample_id
"""

BAD_NEWS_COEFFICIENTS_SQL = f"""
WITH samples AS (SELECT ticker AS sample_id, x, y FROM ({VALID_EVENTS_SQL})), fits AS ({BAD_NEWS_FITS_SQL}), terms AS (
    SELECT sample_id, 'intercept' AS term, n, df, b0 AS estimate,
           sqrt(noise * (1 / n + coalesce(mean_x * mean_x / sxx, 0) + coalesce(mean_z * mean_z / szz, 0))) AS std_error
    FROM fits
    UNION ALL
    SELECT sample_id, 'slope', n, df, b1, sqrt(noise * (1 / sxx + coalesce(z_on_x * z_on_x / szz, 0))) FROM fits
    UNION ALL SELECT sample_id, 'bad_news', n, df, b2, sqrt(noise / szz) FROM fits
)
SELECT sample_id AS ticker, term, n, estimate, std_error, statistic, {T_PROBABILITY_SQL} AS p_value
FROM (SELECT *, estimate / std_error AS statistic FROM terms)
"""

BAD_NEWS_PREDICTIONS_SQL = f"""
WITH folded AS (SELECT *, ((event_id % 10 + 10) % 10)::INT AS fold FROM ({VALID_EVENTS_SQL})), samples AS (
    SELECT struct_pack(ticker, held_out) AS sample_id, x, y
    FROM folded, range(10) folds(held_out) WHERE fold != held_out
)
SELECT event_id, ticker, fold, coalesce(n, 0) AS n_train, y AS ab_ev_ret,
       b0 + coalesce(b1, 0) * x + coalesce(b2, 0) * least(x, 0) AS ols_pred
FROM folded LEFT JOIN ({BAD_NEWS_FITS_SQL}) ON ticker = sample_id.ticker AND fold = sample_id.held_out
"""
