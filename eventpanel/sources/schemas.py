"""Schemas of all input tables, as Spark DDL.

Firms have three identifiers: ``ticker`` (forecast vendor ID), ``permno`` (security ID) and ``gvkey`` (company ID).
Date ranges are inclusive at both ends. Tables may contain duplicate rows unless a key is noted.
"""

VENDOR_SCHEMAS = {
    "forecast_ids": "ticker STRING NOT NULL, cusip STRING, cname STRING, sdates DATE, usfirm INT",
    "security_names": "permno BIGINT NOT NULL, ncusip STRING, comnam STRING, namedt DATE, nameenddt DATE",
    "company_links": (
        "gvkey STRING NOT NULL, linkprim STRING, liid STRING, linktype STRING, lpermno BIGINT, "
        "lpermco BIGINT, usedflag INT, linkdt DATE, linkenddt DATE"
    ),
    "listings": (
        "permno BIGINT NOT NULL, namedt DATE, nameendt DATE, shrcd INT, exchcd INT, primexch STRING, siccd INT"
    ),
    # Key: permno, date.
    "daily": "permno BIGINT NOT NULL, date DATE NOT NULL, ret DOUBLE, prc DOUBLE, shrout DOUBLE, cfacshr DOUBLE",
    # Key: permno, dlstdt.
    "delist": "permno BIGINT NOT NULL, dlstdt DATE NOT NULL, dlret DOUBLE",
    # Key: date.
    "market_index": "date DATE NOT NULL, vwretd DOUBLE",
    "filings": (
        "gvkey STRING NOT NULL, conm STRING, datadate DATE NOT NULL, rdq DATE, ceqq DOUBLE, "
        "indfmt STRING, datafmt STRING, popsrc STRING, consol STRING"
    ),
    "actuals": (
        "ticker STRING NOT NULL, cname STRING, pends DATE, anndats DATE, value DOUBLE, "
        "measure STRING, pdicity STRING, curr_act STRING"
    ),
    "forecasts": (
        "ticker STRING NOT NULL, fpedats DATE, estimator BIGINT, anndats DATE, anntims INT, value DOUBLE, "
        "pdf STRING, fpi STRING, measure STRING, usfirm INT, report_curr STRING, actdats DATE"
    ),
}

SCHEMAS = {
    **VENDOR_SCHEMAS,
    # Key: event_id.
    "event_panel": (
        "event_id BIGINT NOT NULL, ticker STRING NOT NULL, fpend_date DATE NOT NULL, ea_date DATE NOT NULL, "
        "earn_surp DOUBLE, ab_ev_ret DOUBLE"
    ),
    # Key: fit_id, chain, iteration, variable.
    "draws": (
        "fit_id BIGINT NOT NULL, model STRING NOT NULL, chain INT NOT NULL, iteration INT NOT NULL, "
        "warmup BOOLEAN NOT NULL, variable STRING NOT NULL, ticker STRING, value DOUBLE"
    ),
}
# An event table that may be arbitrarily skewed toward a single firm.
SCHEMAS["skewed_events"] = SCHEMAS["event_panel"]
