"""SQL implementations of the event panel queries."""

VALID_EVENTS_SQL = """
SELECT *, earn_surp AS x, ab_ev_ret AS y, year(ea_date)::INT AS ea_year
FROM event_panel WHERE isfinite(earn_surp) AND isfinite(ab_ev_ret)
"""

ALL_EVENTS_SQL = """
SELECT * REPLACE (if(isfinite(earn_surp), earn_surp, NULL) AS earn_surp,
                  if(isfinite(ab_ev_ret), ab_ev_ret, NULL) AS ab_ev_ret)
FROM event_panel
"""

MODEL_INPUT_SQL = f"""
SELECT event_id, ticker, dense_rank() OVER (ORDER BY ticker) AS firm_id, ea_year,
       ea_year - min(ea_year) OVER () + 1 AS year_id, x - avg(x) OVER () AS earn_surp_dm, y - avg(y) OVER () AS ret_dm
FROM ({VALID_EVENTS_SQL})
"""

HEAD_EVENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY fpend_date DESC, earn_surp NULLS LAST, event_id)::INT AS position,
       event_id, ticker, fpend_date, earn_surp
FROM ({ALL_EVENTS_SQL}) QUALIFY position <= 6
"""

SAMPLE_DESCRIPTIVES_SQL = " UNION ALL ".join(f"""
    SELECT '{label}' AS var, avg({value}) AS mean, stddev_samp({value}) AS sd, quantile_cont({value}, 0.05) AS q5,
           quantile_cont({value}, 0.25) AS q25, median({value}) AS q50, quantile_cont({value}, 0.75) AS q75,
           quantile_cont({value}, 0.95) AS q95, count(*) AS n, count(DISTINCT ticker) AS firms
    FROM ({VALID_EVENTS_SQL})
    """ for label, value in (("Ret", "y"), ("X", "x")))

FIRM_MOMENTS_SQL = " UNION ALL ".join(f"""
    SELECT ticker, '{value}' AS var, count({value}) AS n, avg({value}) AS mean, stddev_samp({value}) AS sd,
           min({value}) AS minimum, max({value}) AS maximum
    FROM ({ALL_EVENTS_SQL}) GROUP BY ticker
    """ for value in ("earn_surp", "ab_ev_ret"))

SERIES_LENGTHS_SQL = f"""
SELECT n_events, count(*) AS n_firms
FROM (SELECT count(*) AS n_events FROM ({VALID_EVENTS_SQL}) GROUP BY ticker) GROUP BY ALL
"""

SURPRISE_RANKS_SQL = """
SELECT event_id, earn_surp,
       rank() OVER (ORDER BY earn_surp) + (count(*) OVER (PARTITION BY earn_surp) - 1) / 2 AS avg_rank
FROM event_panel WHERE isfinite(earn_surp)
"""

TRIM_QUANTILES_SQL = f"""
SELECT event_id, ticker, ea_date, earn_surp, ab_ev_ret FROM ({VALID_EVENTS_SQL})
QUALIFY x BETWEEN quantile_cont(x, 0.01) OVER () AND quantile_cont(x, 0.99) OVER ()
    AND y BETWEEN quantile_cont(y, 0.01) OVER () AND quantile_cont(y, 0.99) OVER ()
"""

FIRM_HISTORIES_SQL = f"""
SELECT ticker, count(*) AS n_events,
       list(struct_pack(event_id, ea_date, earn_surp, ab_ev_ret) ORDER BY ea_date, event_id) AS history
FROM ({ALL_EVENTS_SQL}) GROUP BY ticker
"""

NUMBERED_EVENTS_SQL = """
SELECT event_id, ticker, (position - 1) // 40 AS page, position, ea_date,
       if(isfinite(earn_surp), earn_surp, NULL) AS earn_surp, if(isfinite(ab_ev_ret), ab_ev_ret, NULL) AS ab_ev_ret
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ea_date, event_id) AS position FROM skewed_events)
"""

FIRM_HISTORY_PAGES_SQL = f"""
SELECT ticker, page, count(*) AS n_events,
       list(struct_pack(event_id, ea_date, earn_surp, ab_ev_ret) ORDER BY ea_date, event_id) AS history
FROM ({NUMBERED_EVENTS_SQL}) GROUP BY ticker, page
"""
