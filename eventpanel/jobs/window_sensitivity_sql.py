"""DuckDB SQL reference implementation of the window sensitivity job, used by the tests."""

from eventpanel.plans.earnings_sql import SURPRISES_SQL
from eventpanel.plans.least_squares_sql import COEFFICIENT_TESTS_SQL
from eventpanel.plans.prices_sql import DAILY_PANEL_SQL

WINDOW_RESPONSES_SQL = f"""
WITH lengths(sample_id) AS (VALUES (3), (5), (22), (62)), windows AS (
    SELECT sample_id, permno, least(isodow(date) - 1, 5) - (sample_id - 2) AS weekdays_from_monday,
           date + (weekdays_from_monday + 2 * floor(weekdays_from_monday / 5) - isodow(date) + 1)::INT AS ea_match_date,
           if(count(ret + mkt_ret) OVER recent = sample_id,
              product(1 + ret) OVER recent - product(1 + mkt_ret) OVER recent, NULL) AS y
    FROM ({DAILY_PANEL_SQL}), lengths
    WINDOW recent AS (PARTITION BY sample_id, permno ORDER BY date ROWS sample_id - 1 PRECEDING)
), samples AS (
    SELECT sample_id, ticker, earn_surp AS x, y
    FROM (SELECT *, ea_date + [0, 0, 0, 0, 0, 2, 1][isodow(ea_date)] AS ea_match_date FROM ({SURPRISES_SQL}))
    JOIN windows USING (permno, ea_match_date)
    WHERE y IS NOT NULL
    WINDOW own AS (PARTITION BY sample_id)
    QUALIFY x BETWEEN quantile_cont(x, 0.01) OVER own AND quantile_cont(x, 0.99) OVER own
        AND y BETWEEN quantile_cont(y, 0.01) OVER own AND quantile_cont(y, 0.99) OVER own
)
SELECT sample_id AS window_length, coalesce(n, 0) AS n,
       (SELECT count(DISTINCT ticker) FROM samples WHERE samples.sample_id = lengths.sample_id) AS n_firms,
       estimate, std_error, statistic, p_value
FROM lengths LEFT JOIN (SELECT * FROM ({COEFFICIENT_TESTS_SQL}) WHERE term = 'slope') USING (sample_id)
"""
