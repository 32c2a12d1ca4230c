"""SQL equivalents of the quarterly cross-sectional queries."""

from eventpanel.plans.events_sql import VALID_EVENTS_SQL
from eventpanel.plans.least_squares_sql import OLS_FITS_SQL, T_PROBABILITY_SQL

QUARTER_SQL = "4 * year(ea_date) + quarter(ea_date)"

# Expects a relation named estimates, with one value per series and period.
FAMA_MACBETH_SQL = f"""
WITH gaps AS (
    SELECT *, value - avg(value) OVER (PARTITION BY series) AS gap FROM estimates WHERE value IS NOT NULL
), products AS (
    SELECT series, sum(a.gap * b.gap * greatest(1 - abs(a.period - b.period) / 5, 0)) AS squares
    FROM gaps a JOIN gaps b USING (series) GROUP BY series
), tests AS (
    SELECT series, count(*) AS periods, periods - 1 AS df, avg(value) AS estimate,
           if(max(value) - min(value) > 1e-10 * max(abs(value)), sqrt(squares / periods / df), NULL) AS std_error,
           estimate / std_error AS statistic
    FROM gaps JOIN products USING (series) GROUP BY series, squares
)
SELECT * EXCLUDE (df), {T_PROBABILITY_SQL} AS p_value FROM tests
"""

# Expects a relation named announced, with each event's surprise in column x.
SORTED_EVENTS_SQL = f"""
SELECT *, (rank() OVER rising + count(*) OVER rising - 1) * 5 // (2 * count(*) OVER own) + 1 AS portfolio
FROM (SELECT *, {QUARTER_SQL} AS period FROM announced)
WINDOW own AS (PARTITION BY period), rising AS (PARTITION BY period ORDER BY x)
"""

# Expects a relation named positions, with a portfolio and a return y for each event and horizon.
PORTFOLIO_TESTS_SQL = f"""
WITH means AS (SELECT horizon, period, portfolio, avg(y) AS value FROM positions GROUP BY ALL), estimates AS (
    SELECT struct_pack(horizon, portfolio := portfolio::VARCHAR) AS series, period, value FROM means
    UNION ALL
    SELECT struct_pack(horizon, portfolio := 'high-low'), period, high.value - low.value
    FROM means high JOIN means low USING (horizon, period) WHERE high.portfolio = 5 AND low.portfolio = 1
)
SELECT series.horizon, series.portfolio, * EXCLUDE (series) FROM ({FAMA_MACBETH_SQL})
"""

MEAN_QUARTERLY_LINE_SQL = f"""
WITH samples AS (SELECT {QUARTER_SQL} AS sample_id, x, y FROM ({VALID_EVENTS_SQL})), estimates AS (
    SELECT unnest(['intercept', 'slope']) AS series, sample_id AS period, unnest([intercept, slope]) AS value
    FROM ({OLS_FITS_SQL}) WHERE slope IS NOT NULL
)
SELECT series AS term, * EXCLUDE (series) FROM ({FAMA_MACBETH_SQL})
"""

SURPRISE_PORTFOLIOS_SQL = f"""
WITH announced AS ({VALID_EVENTS_SQL}), positions AS (SELECT *, 0 AS horizon FROM ({SORTED_EVENTS_SQL}))
SELECT * EXCLUDE (horizon) FROM ({PORTFOLIO_TESTS_SQL})
"""
