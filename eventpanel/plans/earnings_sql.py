"""SQL implementations of the earnings queries."""

from eventpanel.plans.links_sql import LINK_TABLE_SQL, VALID_COMPANY_LINKS_SQL
from eventpanel.plans.prices_sql import (
    ABNORMAL_RETURNS_SQL,
    CLEAN_PRICES_SQL,
    DAILY_PANEL_SQL,
    IN_STUDY_PERIOD_SQL,
    UNSCREENED_ABNORMAL_RETURNS_SQL,
)
from eventpanel.sources.schemas import VENDOR_SCHEMAS

SOURCE_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) FILTER ({column} IS NULL OR {f"isnan({column})" if kind == "DOUBLE" else "false"}) AS n_missing
    FROM {table}
    """
    for table, schema in VENDOR_SCHEMAS.items()
    for column, kind, *_ in map(str.split, schema.split(","))
)

MATCHED_FILINGS_SQL = f"""
WITH standard AS (
    SELECT DISTINCT gvkey, conm, rdq, datadate, if(isfinite(ceqq), ceqq, NULL) AS ceqq
    FROM filings
    WHERE indfmt = 'INDL' AND datafmt = 'STD' AND popsrc = 'D' AND consol = 'C' AND datadate {IN_STUDY_PERIOD_SQL}
)
SELECT DISTINCT ticker, datadate AS pends, rdq, ceqq
FROM standard JOIN ({LINK_TABLE_SQL}) USING (gvkey)
WHERE datadate BETWEEN linkdt AND linkenddt
  AND datadate BETWEEN fdate_c AND ldate_c AND datadate BETWEEN fdate_i AND ldate_i
WINDOW same_quarter AS (PARTITION BY gvkey, datadate)
QUALIFY count(*) OVER same_quarter = 1 OR (liid = '01' AND count(*) FILTER (liid = '01') OVER same_quarter = 1)
"""

DATED_ACTUALS_SQL = f"""
SELECT ticker, cname, pends AS fpend_date, value AS actual_eps, ceqq, coalesce(rdq, anndats) AS ea_date
FROM actuals LEFT JOIN ({MATCHED_FILINGS_SQL}) USING (ticker, pends)
WHERE measure = 'EPS' AND pdicity = 'QTR' AND curr_act = 'USD' AND pends {IN_STUDY_PERIOD_SQL} AND isfinite(value)
  AND ticker IN (SELECT ticker FROM ({LINK_TABLE_SQL}))
"""

RESOLVED_ANNOUNCEMENTS_SQL = f"""
SELECT ticker, permno, fpend_date, ea_date, actual_eps
FROM ({DATED_ACTUALS_SQL})
JOIN (SELECT DISTINCT * EXCLUDE (gvkey, liid, lname_i, lname_c) FROM ({LINK_TABLE_SQL})) USING (ticker)
WHERE fpend_date BETWEEN linkdt AND linkenddt
  AND fpend_date BETWEEN fdate_c AND ldate_c AND fpend_date BETWEEN fdate_i AND ldate_i
"""

LAST_DAY_FORECASTS_SQL = f"""
SELECT ticker, fpedats AS fpend_date, estimator AS analyst, anndats AS forecast_date, anntims AS forecast_time,
       if(isfinite(value), value, NULL) AS forecast
FROM forecasts
WHERE fpi = '6' AND measure = 'EPS' AND usfirm = 1 AND report_curr = 'USD'
  AND fpedats {IN_STUDY_PERIOD_SQL} AND anndats < fpedats
QUALIFY anndats = max(anndats) OVER (PARTITION BY ticker, fpedats, estimator)
"""

LATEST_FORECASTS_SQL = f"""
WITH winners AS (
    SELECT * EXCLUDE (forecast_time) FROM ({LAST_DAY_FORECASTS_SQL})
    QUALIFY row_number() OVER (PARTITION BY ticker, fpend_date, analyst
                               ORDER BY forecast_time DESC NULLS LAST, forecast DESC NULLS LAST) = 1
)
SELECT *, count(*) OVER (PARTITION BY ticker, fpend_date) AS num_forecasts FROM winners QUALIFY num_forecasts >= 3
"""

FORECAST_CONSENSUS_SQL = f"""
SELECT ticker, fpend_date, count(*) AS num_forecasts,
       if(count(forecast) = count(*), median(forecast), NULL) AS median_fcast_eps,
       max(forecast_date) AS last_forecast_date
FROM ({LATEST_FORECASTS_SQL}) GROUP BY ticker, fpend_date
"""

FRESH_FORECASTS_SQL = f"""
WITH pairs AS (
    SELECT ticker, permno, fpend_date, ea_date, actual_eps, analyst, forecast_date, forecast,
           (ea_date - forecast_date)::INT AS forecast_staleness, (ea_date - fpend_date)::INT AS ea_delay
    FROM ({RESOLVED_ANNOUNCEMENTS_SQL}) JOIN ({LATEST_FORECASTS_SQL}) USING (ticker, fpend_date)
    WHERE forecast_staleness < 180 AND ea_delay < 180
)
SELECT *, count(*) OVER (PARTITION BY ticker, fpend_date) AS num_forecasts FROM pairs QUALIFY num_forecasts >= 3
"""

SURPRISES_SQL = f"""
WITH consensus AS (
    SELECT ticker, permno, fpend_date, ea_date, actual_eps, median(forecast) AS median_fcast_eps,
           count(*) AS num_forecasts, ea_date - [4, 4, 2, 2, 2, 2, 3][isodow(ea_date)] AS two_days_bef_ea
    FROM ({FRESH_FORECASTS_SQL})
    GROUP BY ticker, permno, fpend_date, ea_date, actual_eps HAVING count(forecast) = count(*)
)
SELECT consensus.*, price, (actual_eps - median_fcast_eps) / price AS earn_surp
FROM consensus JOIN ({DAILY_PANEL_SQL}) panel ON consensus.permno = panel.permno AND two_days_bef_ea = date
WHERE price IS NOT NULL
"""

SPLIT_ADJUSTED_SURPRISES_SQL = f"""
WITH factors AS (
    SELECT DISTINCT permno, date, cfacshr FROM ({DAILY_PANEL_SQL})
), ratios AS (
    SELECT fresh.*, coalesce(announced.cfacshr / nullif(made.cfacshr, 0), 1) AS ratio
    FROM ({FRESH_FORECASTS_SQL}) fresh
    LEFT JOIN factors announced ON fresh.permno = announced.permno AND ea_date = announced.date
    LEFT JOIN factors made ON fresh.permno = made.permno AND forecast_date = made.date
), adjusted AS (
    SELECT ticker, permno, fpend_date, ea_date, actual_eps,
           median(forecast * ratio) AS adj_median_fcast_eps, count(*) FILTER (ratio != 1) AS num_adjusted
    FROM ratios GROUP BY ALL
)
SELECT surprises.*, adj_median_fcast_eps, (actual_eps - adj_median_fcast_eps) / price AS adj_earn_surp, num_adjusted
FROM ({SURPRISES_SQL}) surprises JOIN adjusted USING (ticker, permno, fpend_date, ea_date, actual_eps)
"""

FORECAST_ERROR_SUMMARY_SQL = f"""
SELECT coalesce(ea_year::VARCHAR, 'all') AS period, count(*) AS n, min(miss) AS minimum,
       quantile_cont(miss, 0.25) AS q25, median(miss) AS median, avg(miss) AS mean,
       quantile_cont(miss, 0.75) AS q75, max(miss) AS maximum
FROM (SELECT year(ea_date) AS ea_year, actual_eps - median_fcast_eps AS miss FROM ({SURPRISES_SQL}))
GROUP BY ROLLUP (ea_year)
"""

UNTRIMMED_EVENTS_SQL = f"""
SELECT surprises.*, ab_ev_ret
FROM (SELECT *, ea_date + [0, 0, 0, 0, 0, 2, 1][isodow(ea_date)] AS ea_match_date FROM ({SURPRISES_SQL})) surprises
JOIN ({ABNORMAL_RETURNS_SQL}) USING (permno, ea_match_date)
WHERE ab_ev_ret IS NOT NULL
"""

# Requires a relation named `untrimmed`.
TRIMMED_EVENTS_SQL = """
SELECT * FROM untrimmed
QUALIFY earn_surp BETWEEN quantile_cont(earn_surp, 0.01) OVER () AND quantile_cont(earn_surp, 0.99) OVER ()
    AND ab_ev_ret BETWEEN quantile_cont(ab_ev_ret, 0.01) OVER () AND quantile_cont(ab_ev_ret, 0.99) OVER ()
"""

SAMPLE_ATTRITION_SQL = f"""
WITH untrimmed AS ({UNTRIMMED_EVENTS_SQL}), survivors(step, ticker, fpend_date) AS (
    SELECT 1, ticker, pends FROM actuals
    UNION ALL SELECT 2, ticker, fpend_date FROM ({DATED_ACTUALS_SQL})
    UNION ALL SELECT 3, ticker, fpend_date FROM ({RESOLVED_ANNOUNCEMENTS_SQL})
    UNION ALL SELECT 4, ticker, fpend_date
              FROM (SELECT DISTINCT ticker, permno, fpend_date, ea_date, actual_eps FROM ({FRESH_FORECASTS_SQL}))
    UNION ALL SELECT 5, ticker, fpend_date FROM ({SURPRISES_SQL})
    UNION ALL SELECT 6, ticker, fpend_date FROM untrimmed
    UNION ALL SELECT 7, ticker, fpend_date FROM ({TRIMMED_EVENTS_SQL})
)
SELECT step, stage, count(ticker) AS n_rows, count(DISTINCT ticker) AS n_tickers,
       count(DISTINCT (ticker, fpend_date)) FILTER (fpend_date IS NOT NULL) AS n_quarters
FROM (VALUES (1, 'raw'), (2, 'dated'), (3, 'resolved'), (4, 'covered'), (5, 'priced'), (6, 'with_return'),
             (7, 'trimmed')) stages(step, stage)
LEFT JOIN survivors USING (step)
GROUP BY ALL
"""

FILING_EVENT_RETURNS_SQL = f"""
WITH announced AS (
    SELECT DISTINCT gvkey, datadate, rdq, permno, rdq + [0, 0, 0, 0, 0, 2, 1][isodow(rdq)] AS matched
    FROM filings JOIN ({VALID_COMPANY_LINKS_SQL}) USING (gvkey)
    WHERE indfmt = 'INDL' AND datafmt = 'STD' AND popsrc = 'D' AND consol = 'C' AND rdq IS NOT NULL
      AND datadate BETWEEN linkdt AND linkenddt
)
SELECT gvkey, datadate, rdq, announced.permno, price, matched AS ea_match_date, ab_ev_ret
FROM announced
LEFT JOIN ({CLEAN_PRICES_SQL}) prices
       ON announced.permno = prices.permno AND prices.date = rdq - [4, 4, 2, 2, 2, 2, 3][isodow(rdq)]
LEFT JOIN ({UNSCREENED_ABNORMAL_RETURNS_SQL}) windows
       ON announced.permno = windows.permno AND windows.date = matched + [3, 3, 5, 5, 5][isodow(matched)]
"""

STANDING_CONSENSUS_SQL = """
WITH eves AS (
    SELECT DISTINCT ticker, anndats - 1 AS eve FROM actuals
    WHERE measure = 'EPS' AND pdicity = 'QTR' AND curr_act = 'USD'
), standing AS (
    SELECT ticker, eve, fpedats AS fpend_date, if(isfinite(value), value, NULL) AS forecast
    FROM eves JOIN forecasts USING (ticker)
    WHERE fpi IN ('6', '7', '8', '9') AND measure = 'EPS' AND usfirm = 1 AND report_curr = 'USD'
      AND fpedats IS NOT NULL AND eve - anndats BETWEEN 0 AND 179
    QUALIFY row_number() OVER (PARTITION BY ticker, eve, fpedats, estimator
                               ORDER BY anndats DESC, anntims DESC NULLS LAST, forecast DESC NULLS LAST) = 1
)
SELECT ticker, eve, fpend_date, count(*) AS num_forecasts,
       if(count(forecast) = count(*), median(forecast), NULL) AS median_fcast_eps
FROM standing GROUP BY ALL
"""
