"""DuckDB reference queries for testing the event sample jobs."""

from eventpanel.plans.earnings_sql import (
    SPLIT_ADJUSTED_SURPRISES_SQL,
    TRIMMED_EVENTS_SQL,
    UNTRIMMED_EVENTS_SQL,
)
from eventpanel.plans.prices_sql import ABNORMAL_RETURNS_SQL

EVENT_SAMPLE_SQL = f"""
WITH untrimmed AS ({UNTRIMMED_EVENTS_SQL})
SELECT *, dense_rank() OVER (ORDER BY ticker) AS firm_id FROM ({TRIMMED_EVENTS_SQL})
"""

SPLIT_ADJUSTED_SAMPLE_SQL = f"""
WITH untrimmed AS (
    SELECT surprises.*, ab_ev_ret
    FROM (SELECT * EXCLUDE (adj_median_fcast_eps, adj_earn_surp, num_adjusted)
                   REPLACE (adj_median_fcast_eps AS median_fcast_eps, adj_earn_surp AS earn_surp),
                 ea_date + [0, 0, 0, 0, 0, 2, 1][isodow(ea_date)] AS ea_match_date
          FROM ({SPLIT_ADJUSTED_SURPRISES_SQL})) surprises
    JOIN ({ABNORMAL_RETURNS_SQL}) USING (permno, ea_match_date)
    WHERE ab_ev_ret IS NOT NULL
)
SELECT *, dense_rank() OVER (ORDER BY ticker) AS firm_id FROM ({TRIMMED_EVENTS_SQL})
"""
