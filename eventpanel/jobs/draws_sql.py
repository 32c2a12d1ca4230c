"""DuckDB reference queries for testing the posterior draw jobs."""

DRAW_HISTOGRAMS_SQL = """
SELECT fit_id, variable, bin, bin * 0.3e0 AS bin_start, count(*) AS n
FROM (SELECT *, floor(value / 0.3e0)::BIGINT AS bin
      FROM draws WHERE NOT warmup AND isfinite(value) AND variable != 'lp__')
GROUP BY ALL
"""

EXPORTED_DRAWS_SQL = """
SELECT * REPLACE (if(ticker IN ('', 'NA'), NULL, ticker) AS ticker, if(isfinite(value), value, NULL) AS value)
FROM draws
"""
