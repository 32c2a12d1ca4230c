"""Small versions of all input tables, covering the edge cases found in real deliveries.

All rows are synthetic test data, including the deliberately corrupted codes, names and numbers.
"""

import math
import random
from datetime import date, timedelta

from tests.support import arrow_schema, write_tables

# Two date ranges: one spans the start of the study period and the other spans its end.
DAYS = [date(1989, 11, 1) + timedelta(offset) for offset in range(560)] + [
    date(2020, 12, 20) + timedelta(offset) for offset in range(20)
]
QUARTERS = [
    date(1989, 12, 31),
    date(1990, 3, 31),
    date(1990, 6, 30),
    date(1990, 9, 30),
    date(1990, 12, 31),
]
TICKERS = [
    "HOT",
    "AA",
    "aa",
    "AA ",
    "",
    "NA",
    'Ä,"B',
    "\U0001d538",
    "￮",
    "C/1",
    "C/B",
    "DD",
    "EE",
    "FF",
    "GG",
    "HH",
]


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)
    tables = {
        **_generate_identifier_tables(rng),
        **_generate_market_tables(rng),
        **_generate_earnings_tables(rng),
        "event_panel": _generate_events(rng),
    }
    tables["skewed_events"] = tables["event_panel"]
    keyed_tables = {"daily", "delist", "market_index", "event_panel", "skewed_events"}
    corrupted = {
        name: _corrupt_rows(rng, name, rows, repeat=name not in keyed_tables)
        for name, rows in tables.items()
    }
    return write_tables(folder, **corrupted, draws=_generate_draws(rng))


def _corrupt_rows(rng, table_name, rows, repeat):
    """Null out or corrupt about 1% of nullable values, duplicate some rows if ``repeat`` is set, and shuffle."""

    def maybe_corrupt(field, value):
        if not field.nullable or rng.random() > 0.012:
            return value
        if isinstance(value, float):
            return rng.choice([None, math.nan, math.inf, -math.inf])
        return (
            rng.choice([None, value.lower(), f"{value} "])
            if isinstance(value, str)
            else None
        )

    schema = arrow_schema(table_name)
    rows = [tuple(map(maybe_corrupt, schema, row)) for row in rows]
    rows += rng.sample(rows, len(rows) // 8) if repeat else []
    rng.shuffle(rows)
    return rows


def _generate_identifier_tables(rng):
    min_date = date(1985, 1, 1)
    max_date = date(2021, 12, 31)
    ids, names, links, listings = [], [], [], []
    for firm, ticker in enumerate(TICKERS):
        cusip = "" if firm == 3 else f"C{firm}"
        ids += [
            (ticker, cusip, f"Firm {firm}", day, 1)
            for day in (min_date, DAYS[9], max_date)
        ]
        names += [
            (firm, cusip, f"FIRM {firm}", min_date, DAYS[99]),
            (firm, cusip, f"Firm {firm}", DAYS[150], max_date),
        ]
        links.append(
            (
                f"00{firm}",
                "P",
                "01",
                "LC",
                firm,
                firm,
                1,
                min_date,
                rng.choice([None, max_date]),
            )
        )
        listings.append((firm, min_date, max_date, 10, 1, "N", 2000))
        for _ in range(8 if firm == 1 else 1):
            start = rng.choice(DAYS[:300])
            end = start + timedelta(400 if firm == 1 else rng.randint(-5, 200))
            listings.append(
                (
                    firm,
                    start,
                    end,
                    11,
                    3,
                    "Q",
                    100 if firm == 1 else rng.choice([4399, 4400, 5500, 5501, 6500]),
                )
            )
    # Many securities reuse one ticker, some with a null start or end date or outside the ticker's date range.
    for security in range(100, 130):
        ticker_start, ticker_end = sorted(rng.sample(DAYS, 2))
        start, end = sorted(rng.sample(DAYS, 2))
        ids += [
            ("HOT", f"C{security}", "Reused", day, 1)
            for day in (ticker_start, ticker_end)
        ]
        name = rng.choice(["Reused", "Reused", "REUSED"])
        names.append(
            (
                security,
                f"C{security}",
                name,
                rng.choice([start] * 5 + [None]),
                rng.choice([end] * 5 + [None]),
            )
        )
        links.append(
            (
                "000",
                "C",
                rng.choice(["01", "02", "03", "04"]),
                "LU",
                security,
                0,
                0,
                rng.choice([None, start]),
                None,
            )
        )
    links += [
        ("005", "P", "02", "LU", 6, 5, 1, min_date, None),
        ("007", "J", "01", "LC", 7, 7, -1, min_date, None),
    ]
    return {
        "forecast_ids": ids,
        "security_names": names,
        "company_links": links,
        "listings": listings,
    }


def _generate_market_tables(rng):
    trading_days = [
        day for day in DAYS if rng.random() < (0.98 if day.weekday() < 5 else 0.1)
    ]
    daily, delist = [], []
    for security in [*range(len(TICKERS)), 100, 101]:
        for index, day in enumerate(trading_days):
            price = {(12, 0): 1.0, (13, len(trading_days) - 1): -0.5}.get(
                (security, index), rng.choice([-1, 1]) * rng.uniform(2, 40)
            )
            ret = -1.0 if rng.random() < 0.003 else round(rng.gauss(0, 0.02), 4)
            split_factor = (
                0.0 if rng.random() < 0.03 else 2.0 if day < date(1990, 7, 1) else 1.0
            )
            if rng.random() < 0.98:
                daily.append(
                    (
                        security,
                        day,
                        ret,
                        None if security == 101 else price,
                        1000.0,
                        split_factor,
                    )
                )
        delist += [
            (security, day, rng.choice([None, math.nan, -0.3]))
            for day in rng.sample(DAYS, 200)
        ]
    index = [
        (day, round(rng.gauss(0, 0.01), 4))
        for day in trading_days
        if rng.random() < 0.99
    ]
    return {"daily": daily, "delist": delist, "market_index": index}


def _generate_earnings_tables(rng):
    filings, actuals, forecasts = [], [], []
    for firm, ticker in enumerate(TICKERS):
        for quarter in QUARTERS:
            ea_date = quarter + timedelta(rng.choice([*range(20, 40), -3, 179, 180]))
            for _ in range(rng.choice([1, 1, 1, 2])):
                filing_date = rng.choice([ea_date, ea_date + timedelta(1), None])
                filings.append(
                    (
                        f"00{firm}",
                        "Firm",
                        quarter,
                        filing_date,
                        float(rng.randint(0, 2)),
                        "INDL",
                        "STD",
                        "D",
                        "C",
                    )
                )
                actuals.append(
                    (
                        ticker,
                        "Firm",
                        quarter,
                        ea_date,
                        round(rng.gauss(1, 0.3), 3),
                        "EPS",
                        "QTR",
                        "USD",
                    )
                )
            for broker in range(40 if ticker == "HOT" else rng.randint(2, 9)):
                for _ in range(3):
                    forecast_date = quarter - timedelta(
                        rng.choice([0, 10, 10, 11, 40, 150, 160])
                    )
                    time = rng.choice([None, 100, 100, 200])
                    value = round(rng.gauss(1, 0.1), 2)
                    delivery_date = rng.choice(
                        [forecast_date, date(2010, 1, 1), date(2018, 1, 1)]
                    )
                    forecasts.append(
                        (
                            ticker,
                            quarter,
                            broker,
                            forecast_date,
                            time,
                            value,
                            "D",
                            "6",
                            "EPS",
                            1,
                            "USD",
                            delivery_date,
                        )
                    )
    return {"filings": filings, "actuals": actuals, "forecasts": forecasts}


def _generate_events(rng):
    points_by_ticker = {
        "single": [(0.01, 0.02)],
        "pair": [(0.01, 0.02), (0.02, -0.01)],
        "twins": [(0.01, 0.03)] * 2,
        "constant surprise": [(0.003, rng.gauss(0, 0.08)) for _ in range(11)],
        "constant return": [(rng.gauss(0, 0.01), 0.1) for _ in range(11)],
        "exact": [(step / 700, 0.01 + 3 * step / 700) for step in range(9)],
        "unusable": [(math.nan, 0.1), (0.01, None)],
    }
    for ticker in TICKERS:
        intercept, slope = rng.gauss(0, 0.02), rng.gauss(3, 2)
        num_events = 150 if ticker == "HOT" else rng.randint(3, 30)
        surprises = [
            rng.choice([0.0, -0.0, *[round(rng.gauss(0, 0.01), 4)] * 8])
            for _ in range(num_events)
        ]
        points_by_ticker[ticker] = [
            (x, intercept + slope * x + rng.gauss(0, 0.08)) for x in surprises
        ]
    rows = [
        (ticker, *point)
        for ticker, points in points_by_ticker.items()
        for point in points
    ]
    ea_dates = [
        date(rng.choice([2001, 2002, 2003, 2006, 2007, 2009]), rng.randint(1, 12), 1)
        for _ in rows
    ]
    ids = rng.sample(range(1, 5000), len(rows))
    return [
        (key, ticker, day - timedelta(30), day, x, y)
        for key, day, (ticker, x, y) in zip(ids, ea_dates, rows)
    ]


def _generate_draws(rng):
    single_firm_vars = dict.fromkeys(["a0", "a1", "sigma", "lp__"], "AA")
    hyperparameters = dict.fromkeys(
        ["mu_b[1]", "mu_b[2]", "tau[1]", "tau[2]", "L_Omega[2,1]", "rho", "sig_t"]
    )
    firm_coefs = {
        f"b[{j},{k}]": ticker
        for j, ticker in [
            ("1", "HOT"),
            ("2", "aa"),
            ("02", "aa"),
            ("3", None),
            ("4", ""),
        ]
        for k in "12"
    }
    malformed_vars = dict.fromkeys(
        [
            "b[1,22]",
            "B[1,2]",
            " b[1,2]",
            "b[1,2]\n",
            "b[1234567890,2]",
            "NA",
            "",
            'x,"y"',
        ],
        "NA",
    )
    z_scores = dict.fromkeys(
        [
            "z[1,1]",
            "z[2,1]",
            "z[1,2]",
            "z[2,3]",
            "z[1,01]",
            "z_t[0]",
            "z_t[01]",
            "z_t[999999999]",
        ],
        "DD",
    )
    shocks = dict.fromkeys(f"z_t[{period}]" for period in [*range(1, 12), 13])
    fits = [
        ("simple_vweak", single_firm_vars, [40] * 4, 0.0),
        ("simple_wkinfo", single_firm_vars, [131] * 3, 0.0),
        ("simple_wkinfo", dict.fromkeys(single_firm_vars, "pair"), [20, 20, 15], 0.0),
        ("simple_wkinfo", single_firm_vars, [30] * 2, 0.01),
        ("simple_vweak", single_firm_vars, [3] * 4, 0.0),
        (
            "multilevel",
            firm_coefs
            | malformed_vars
            | dict.fromkeys(["constant", "stuck", "ties", "outlier"]),
            [24] * 4,
            0.001,
        ),
        ("multilevel_ar1", hyperparameters | z_scores | shocks, [13] * 2, 0.02),
        ("multilevel", firm_coefs, [1], 0.0),
    ]
    rows = []
    for fit_id, (model, variables, chain_lengths, invalid_rate) in enumerate(fits, 1):
        for variable, ticker in variables.items():
            for chain, length in enumerate(chain_lengths, 1):
                state = 0.0
                for iteration in range(1, length + 6):
                    state = 0.6 * state + rng.gauss(0, 0.5)
                    overrides = {
                        "constant": 0.1,
                        "stuck": float(chain),
                        "ties": float(round(state)),
                        "outlier": state**9,
                    }
                    value = overrides.get(variable, round(state, 4))
                    if rng.random() < invalid_rate:
                        value = rng.choice([None, math.nan, math.inf])
                    rows.append(
                        (
                            fit_id,
                            model,
                            chain,
                            iteration,
                            iteration <= 5,
                            variable,
                            ticker,
                            value,
                        )
                    )
    rng.shuffle(rows)
    return rows
