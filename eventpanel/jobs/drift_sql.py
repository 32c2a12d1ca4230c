"""DuckDB reference query for testing the post-earnings-announcement drift job."""

from eventpanel.plans.earnings_sql import UNTRIMMED_EVENTS_SQL
from eventpanel.plans.prices_sql import DAILY_PANEL_SQL
from eventpanel.plans.quarters_sql import PORTFOLIO_TESTS_SQL, SORTED_EVENTS_SQL

ANNOUNCEMENT_DRIFT_SQL = f"""
WITH announced AS MATERIALIZED (
    SELECT permno, ea_date, earn_surp AS x, ea_date + [3, 3, 5, 5, 5, 5, 4][isodow(ea_date)] AS date
    FROM ({UNTRIMMED_EVENTS_SQL})
), traded AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY permno ORDER BY date) AS nth
    FROM (SELECT DISTINCT permno, date, ret, mkt_ret FROM ({DAILY_PANEL_SQL}))
), held AS (
    SELECT horizon, bought.permno, bought.date,
           product(if(later.ret + later.mkt_ret IS NULL, 1, greatest(1 + later.ret, 0)))
           - product(if(later.ret + later.mkt_ret IS NULL, 1, greatest(1 + later.mkt_ret, 0))) AS y
    FROM (SELECT *, unnest([5, 21, 63, 252]) AS horizon FROM traded SEMI JOIN announced USING (permno, date)) bought
    JOIN traded later ON later.permno = bought.permno AND later.nth - bought.nth BETWEEN 1 AND horizon
    GROUP BY ALL
), positions AS (SELECT * FROM ({SORTED_EVENTS_SQL}) JOIN held USING (permno, date))
SELECT * FROM ({PORTFOLIO_TESTS_SQL})
"""
