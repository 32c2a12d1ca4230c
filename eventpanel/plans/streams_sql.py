"""SQL equivalents of each streaming query's result after all input has been processed."""

from eventpanel.plans.earnings_sql import FORECAST_CONSENSUS_SQL
from eventpanel.plans.events_sql import VALID_EVENTS_SQL
from eventpanel.plans.least_squares_sql import FIRM_LINES_SQL
from eventpanel.plans.prices_sql import UNSCREENED_ABNORMAL_RETURNS_SQL

STREAMED_CONSENSUS_SQL = FORECAST_CONSENSUS_SQL

STREAMED_ABNORMAL_RETURNS_SQL = UNSCREENED_ABNORMAL_RETURNS_SQL

STREAMED_FIRM_LINES_SQL = f"""
SELECT ticker, n, intercept, slope, slope_error AS slope_std_error, last_ea_date
FROM ({FIRM_LINES_SQL})
JOIN (SELECT ticker, max(ea_date) AS last_ea_date FROM ({VALID_EVENTS_SQL}) GROUP BY ticker) USING (ticker)
"""

CHAIN_BLOCKS_SQL = """
SELECT fit_id, variable, chain, warmup, floor((iteration - 1) / 100)::INT AS block,
       count(number) AS n, count(*) - count(number) AS n_bad, avg(number) AS mean, stddev_samp(number) AS sd,
       min(number) AS minimum, max(number) AS maximum
FROM (SELECT *, if(isfinite(value), value, NULL) AS number FROM draws) GROUP BY ALL
"""
