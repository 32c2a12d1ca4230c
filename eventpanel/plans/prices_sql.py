"""SQL implementations of the price queries."""

from eventpanel.plans.links_sql import LINK_TABLE_SQL

IN_STUDY_PERIOD_SQL = "BETWEEN DATE '1990-01-01' AND DATE '2020-12-31'"

CLEAN_PRICES_SQL = """
SELECT permno, date, if(isfinite(ret), ret, NULL) AS ret, if(isfinite(prc), abs(prc), NULL) AS price,
       if(isfinite(shrout), price * shrout, NULL) AS mve, if(isfinite(cfacshr), cfacshr, NULL) AS cfacshr
FROM daily
"""

MARKET_RETURNS_SQL = (
    "SELECT date, if(isfinite(vwretd), vwretd, NULL) AS mkt_ret FROM market_index"
)

PATCH_DELISTING_SQL = f"""
SELECT prices.permno, date,
       CASE WHEN ret IS NOT NULL THEN ret WHEN isfinite(dlret) THEN dlret WHEN dlstdt IS NOT NULL THEN -1 END AS ret,
       CASE WHEN prices.ret IS NOT NULL THEN 'daily' WHEN isfinite(dlret) THEN 'delist'
            WHEN dlstdt IS NOT NULL THEN 'default' ELSE 'missing' END AS ret_source
FROM ({CLEAN_PRICES_SQL}) prices LEFT JOIN delist ON prices.permno = delist.permno AND date = dlstdt
"""

SCREEN_MIN_PRICE_SQL = f"""
SELECT permno, date, price, mve, min(price) OVER (PARTITION BY permno) AS min_price
FROM ({CLEAN_PRICES_SQL})
QUALIFY min_price > 1 AND date {IN_STUDY_PERIOD_SQL}
"""

ROLLING_COMPOUND_RETURN_SQL = f"""
SELECT permno, date, if(count(ret) OVER recent = 5, product(1 + ret) OVER recent, NULL) AS gross_return
FROM ({CLEAN_PRICES_SQL})
WINDOW recent AS (PARTITION BY permno ORDER BY date ROWS 4 PRECEDING)
"""

DAILY_PANEL_SQL = f"""
SELECT permno, date, patched.ret, screened.price, screened.mve, cfacshr, mkt_ret
FROM ({SCREEN_MIN_PRICE_SQL}) screened
JOIN ({PATCH_DELISTING_SQL}) patched USING (permno, date)
JOIN ({CLEAN_PRICES_SQL}) USING (permno, date)
JOIN ({MARKET_RETURNS_SQL}) USING (date)
JOIN listings USING (permno)
WHERE permno IN (SELECT permno FROM ({LINK_TABLE_SQL}))
  AND date BETWEEN namedt AND nameendt
  AND shrcd IN (10, 11) AND exchcd IN (1, 2, 3) AND primexch IN ('N', 'A', 'Q')
  AND siccd NOT BETWEEN 4400 AND 5500 AND siccd NOT BETWEEN 6000 AND 6500
"""

# Requires a relation named `days`.
WINDOW_RETURNS_SQL = """
SELECT permno, date, date - [5, 5, 5, 3, 3, 3, 4][isodow(date)] AS ea_match_date,
       if(count(ret + mkt_ret) OVER recent = 5,
          product(1 + ret) OVER recent - product(1 + mkt_ret) OVER recent, NULL) AS ab_ev_ret
FROM days
WINDOW recent AS (PARTITION BY permno ORDER BY date ROWS 4 PRECEDING)
"""

ABNORMAL_RETURNS_SQL = f"WITH days AS ({DAILY_PANEL_SQL}) {WINDOW_RETURNS_SQL}"

UNSCREENED_ABNORMAL_RETURNS_SQL = f"""
WITH days AS (SELECT * FROM ({CLEAN_PRICES_SQL}) JOIN ({MARKET_RETURNS_SQL}) USING (date)) {WINDOW_RETURNS_SQL}
"""

RETURN_HISTOGRAM_SQL = """
WITH span AS (
    SELECT min(ret) AS low, (max(ret) - min(ret)) / 50 AS width FROM daily WHERE isfinite(ret) HAVING count(*) > 0
), counts AS (
    SELECT if(width = 0, 0, least(floor((ret - low) / width), 49)) AS bin, count(*) AS n
    FROM daily, span WHERE isfinite(ret) GROUP BY ALL
)
SELECT bins.bin::INT AS bin, low + bins.bin * width AS bin_start, coalesce(n, 0) AS n
FROM span, range(50) bins(bin) LEFT JOIN counts ON bins.bin = counts.bin
WHERE width > 0 OR bins.bin = 0
"""
