"""SQL implementations of the link queries."""

LINK_SCORED_SQL = """
WITH ticker_spans AS (
    SELECT ticker, cusip, min(sdates) AS fdate_i, max(sdates) AS ldate_i, max(cname) AS lname_i
    FROM forecast_ids WHERE usfirm = 1 GROUP BY ALL
), security_spans AS (
    SELECT permno, ncusip, min(namedt) AS fdate_c, max(nameenddt) AS ldate_c, max(comnam) AS lname_c
    FROM security_names GROUP BY ALL
)
SELECT ticker, permno, cusip, fdate_i, ldate_i, fdate_c, ldate_c, lname_i, lname_c,
       CASE WHEN ldate_i >= fdate_c AND ldate_c >= fdate_i THEN 0
            WHEN lname_i = lname_c AND (ldate_i < fdate_c OR ldate_c < fdate_i) THEN 1 END AS score
FROM ticker_spans JOIN security_spans ON cusip = ncusip
WHERE score IS NOT NULL
"""

LINK_SPANS_PRUNED_SQL = f"""
WITH collapsed AS (
    SELECT ticker, permno, min(fdate_i) AS fdate_i, max(ldate_i) AS ldate_i, min(fdate_c) AS fdate_c,
           max(ldate_c) AS ldate_c, max(lname_i) AS lname_i, max(lname_c) AS lname_c
    FROM ({LINK_SCORED_SQL}) WHERE NOT regexp_matches(ticker, '/[0-9]') GROUP BY ALL
)
SELECT * FROM collapsed
WINDOW by_security AS (PARTITION BY ticker ORDER BY permno)
QUALIFY row_number() OVER by_security = 1
     OR fdate_i < lag(fdate_i) OVER by_security
     OR ldate_i > lag(ldate_i) OVER by_security
"""

VALID_COMPANY_LINKS_SQL = """
SELECT gvkey, liid, lpermno AS permno, linkdt, coalesce(linkenddt, DATE '2030-06-30') AS linkenddt
FROM company_links
WHERE usedflag IN (0, 1) AND linktype IN ('LU', 'LC') AND linkprim IN ('P', 'C') AND lpermno IS NOT NULL
"""

LINK_TABLE_SQL = f"""
SELECT gvkey, liid, permno, ticker, linkdt, linkenddt, fdate_i, ldate_i, fdate_c, ldate_c, lname_i, lname_c
FROM ({VALID_COMPANY_LINKS_SQL}) JOIN ({LINK_SPANS_PRUNED_SQL}) USING (permno)
WHERE linkdt IS NULL OR ldate_i BETWEEN linkdt AND linkenddt OR ldate_c BETWEEN linkdt AND linkenddt
"""

REUSED_TICKERS_SQL = f"""
WITH valid AS (
    SELECT ticker, permno, greatest(fdate_i, fdate_c) AS first_day, least(ldate_i, ldate_c) AS last_day,
           fdate_c IS NOT NULL AND ldate_c IS NOT NULL AS bounded
    FROM ({LINK_SPANS_PRUNED_SQL})
)
SELECT ticker, a.permno AS permno_a, b.permno AS permno_b,
       if(a.bounded, greatest(a.last_day - a.first_day + 1, 0), 0)::INT AS days_a,
       if(b.bounded, greatest(b.last_day - b.first_day + 1, 0), 0)::INT AS days_b,
       if(a.bounded AND b.bounded,
          greatest(least(a.last_day, b.last_day) - greatest(a.first_day, b.first_day) + 1, 0), 0)::INT AS overlap_days
FROM valid a JOIN valid b USING (ticker)
WHERE a.permno < b.permno
"""

AMBIGUOUS_LINK_DAYS_SQL = f"""
WITH pruned_links AS ({LINK_SPANS_PRUNED_SQL}),
link_days AS (
    SELECT ticker, permno, unnest(generate_series(fdate_i, ldate_i, INTERVAL 1 DAY)) AS day, fdate_c, ldate_c
    FROM pruned_links
),
valid_days AS (
    SELECT ticker, permno, count(*) OVER (PARTITION BY ticker, day) AS links
    FROM link_days WHERE day BETWEEN fdate_c AND ldate_c
)
SELECT ticker, permno, count(links)::INT AS days, count(CASE WHEN links > 1 THEN 1 END)::INT AS shared_days
FROM pruned_links LEFT JOIN valid_days USING (ticker, permno) GROUP BY ticker, permno
"""
