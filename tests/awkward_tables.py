"""Seeded edge-case tables that satisfy only the documented key constraints.

All pages, files and prices, including the corrupted ones, are synthetic test data.
"""

import datetime as dt
import random

from tests.support import INF, NAN

TICKERS = [
    "ZUXQA",
    "AAA",
    "aaa",
    "AB.A",
    "AB.B",
    "AC.BX",
    "AD-B",
    "É",
    "𝒜",
    "ﬁ",
    "A&B",
    "TWIN1",
    "TWIN2",
    "TWIN3",
    "FLAT",
    "RISER",
    "LATE",
    "GONE",
    "BUST",
    "ZEROS",
    "MINUS",
    "THIN",
    "NEVER",
    'Q,"%2C',
    " PAD ",
    "",
]
SECTORS = ["Banking", "Banking", "Banking", "Oil/Gas: 100%", "unknown", "", "007", None]
MODELS = ["drift", "tone", "crowding", "Drift"]
LAST_STORED = dt.date(2025, 9, 30)


def _generate_dates(rng: random.Random) -> list[dt.date]:
    """Generate irregular dates with a full-year gap and one date in the previous century."""

    def sample_dates(start: dt.date, n_days: int, fraction: float) -> list[dt.date]:
        return [
            start + dt.timedelta(n) for n in range(n_days) if rng.random() < fraction
        ]

    return [
        dt.date(1999, 12, 31),
        *sample_dates(dt.date(2021, 9, 1), 100, 0.7),
        *sample_dates(dt.date(2023, 9, 1), 750, 0.35),
        *sample_dates(dt.date(2025, 9, 25), 37, 0.9),
    ]


def _generate_closes(
    rng: random.Random, ticker: str, market_returns: list[float]
) -> list:
    """Generate one closing price per date, using Ellipsis as the sentinel for a missing row."""
    ticker_rng = random.Random(str(market_returns[0]) + ticker.rstrip("12"))
    price = 50.0
    closes = []
    beta = ticker_rng.choice([0.2, 1.0, 3.0])
    for index, market_return in enumerate(market_returns):
        skewed_noise = ticker_rng.choice([0.01, 0.01, 0.01, -0.03]) * (
            index // 40 % 3 - 1
        )
        price *= 1 + beta * market_return + skewed_noise + ticker_rng.gauss(0, 0.002)
        closes.append(round(price, 2))
    midpoint = len(closes) // 2
    overrides = {
        "FLAT": [7.0] * len(closes),
        "RISER": [10.0 + n for n in range(len(closes))],
        "LATE": [...] * (len(closes) - 60) + closes[-60:],
        "GONE": closes[:midpoint] + [...] * (len(closes) - midpoint),
        "BUST": closes[:midpoint] + [0.0] + [...] * (len(closes) - midpoint - 1),
        "ZEROS": [0.0 if rng.random() < 0.05 else close for close in closes],
        "MINUS": [-close if rng.random() < 0.01 else close for close in closes],
        "THIN": [close if rng.random() < 0.3 else ... for close in closes],
        "NEVER": [rng.choice([None, NAN, ...]) for _ in closes],
    }
    if ticker in overrides or ticker.startswith("TWIN"):
        return overrides.get(ticker, closes)
    return [
        rng.choice([..., None, NAN, INF, -INF]) if rng.random() < 0.03 else c
        for c in closes
    ]


def _timestamp_at(date: dt.date, hours: float) -> dt.datetime:
    return dt.datetime.combine(date, dt.time()) + dt.timedelta(hours=hours)


def _generate_bars(rng: random.Random, prices: list[tuple]) -> list[tuple]:
    """Generate bars with out-of-order download IDs, some fetched before their trading date."""
    ids = iter(rng.sample(range(-(10**6), 10**12), 4 * len(prices) + 100))
    rows = []
    for ticker, date, close in prices:
        for _ in range(4 if ticker == "ZUXQA" else rng.choice([0, 1, 1, 1, 1, 2])):
            download_id = next(ids)
            fetched_at = _timestamp_at(
                date, rng.choice([-30, -6, 0, 2.5, 18, 18, 26.5, 162, 168, 192, 900])
            )
            values = {"Close": rng.choice([close] * 12 + [None, NAN, 49.5])}
            if rng.random() < 0.2:
                fields = ["Open", "High", "Low", "Volume", "close", "Adj Close"]
                values |= {
                    f: rng.choice([close, close, 1.0, 99.0, 0.0, -1.0, NAN])
                    for f in fields
                }
                del values[rng.choice(list(values))]
            rows += [
                (download_id, ticker, date, *item, fetched_at)
                for item in values.items()
            ]
    # Add a volume-only bar whose fetch timestamp falls in the daylight saving time (DST) gap.
    dst_gap_timestamp = dt.datetime(2025, 3, 9, 2, 30)
    rows.append(
        (next(ids), "AAA", dt.date(2025, 9, 23), "Volume", 5.0, dst_gap_timestamp)
    )
    return rows + rng.sample(rows, 200) + [rows[7]] * 300


def _generate_pages(rng: random.Random, dates: list[dt.date]) -> list[tuple]:
    def render_cell(text: str) -> str:
        text = text.replace("&", "&amp;")
        encoded = text.replace(".", "&#46;").replace("-", "&#x2D;")
        return rng.choice(
            [text, f"<a href='x'>{text}</a>\n", f" <b>{encoded}</b>&nbsp;"]
        )

    def render_page(constituents: list[str]) -> str:
        rows = [
            f"<td>Old</td><td class='c'>{render_cell(ticker)}</td>"
            for ticker in constituents
        ]
        rows += rng.sample(["", "<td>short</td>", "<td></td><td>&nbsp;</td>"], 2)
        rng.shuffle(rows)
        header = f"<TR><TH>Old Symbol</TH><TH>{render_cell('Symbol')}</TH><TH>Symbol</TH></TR>"
        body = "".join(f"<tr>{row}</tr>" for row in rows)
        return f"<TABLE id='t'><thead>{header}</thead>{body}</TABLE>{trailing_table}"

    trailing_table = "<table><tr><th>Symbol</th></tr><tr><td>LATER</td></tr></table>"
    invalid_pages = [
        None,
        "",
        "<p>Closed</p>",
        "<table></table>",
        render_page([]),
        render_page(["AB.B"]),
    ]
    invalid_pages.append(f"<table><tr><td>Notice</td></tr></table>{trailing_table}")
    rows = []
    for page_id in rng.sample(range(10**9), 90):
        html = render_page(rng.choices([*TICKERS, "UNPRICED"], k=20))
        rows.append(
            (
                page_id,
                rng.choice(["BIG", "BIG", "BIG", "big", "MID", "SMALL"]),
                "https://index.example/members",
                _timestamp_at(rng.choice(dates[::12]), rng.choice([0, 9, 23.99])),
                rng.choice([200] * 8 + [304, 399, 400, None]),
                rng.choice(invalid_pages) if rng.random() < 0.25 else html,
            )
        )
    url, fetched_at = rows[0][2:4]
    return [
        *rows,
        (-3, "DOWN", url, fetched_at, 503, render_page(["AAA"])),
        (-2, "EMPTIED", url, fetched_at, 200, render_page(["AAA"])),
        (
            -1,
            "EMPTIED",
            url,
            fetched_at + dt.timedelta(days=40),
            200,
            render_page(["AB.B"]),
        ),
    ]


def _generate_csv_files(rng: random.Random, dates: list[dt.date]) -> list[tuple]:
    invalid_cells = [
        "",
        "NaN",
        "inf",
        "#N/A",
        "1e999",
        " 5",
        "5 ",
        "5d",
        "0x1p3",
        "1.2.3",
        "-",
        "٣",
    ]
    edge_case_numbers = ["0", "-20.5", "+21.", ".2e2", "2.1E+1"]
    invalid_dates = [
        "",
        "2025-02-30",
        "2025-1-5",
        "2025-01-05 00:00",
        "0000-01-01",
        "Date",
    ]
    contents = [None, "", "Date,AAA", "Date\n2025-01-02\n", "\n2025-01-02,1\n"]
    for _ in range(25):
        header = rng.choices([*TICKERS[:9], "", " PAD "], k=rng.randint(1, 5))
        lines = [",".join(["Date", *header])]
        for date in rng.choices(dates[-60:], k=rng.choice([2, 3, 40, 60])):
            cells = [
                (
                    rng.choice(invalid_cells + edge_case_numbers)
                    if rng.random() < 0.15
                    else f"{price:.2f}"
                )
                for price in (rng.uniform(20, 22) for _ in range(len(header) + 1))
            ]
            date_cell = rng.choice(invalid_dates) if rng.random() < 0.1 else str(date)
            n_cells = len(header) + rng.choice([0] * 8 + [-1, 1])
            lines.append(
                ",".join([date_cell, *cells[:n_cells]]) if rng.random() < 0.97 else ""
            )
        line_sep = rng.choice(["\n", "\r\n"])
        contents.append(line_sep.join(lines) + rng.choice(["", line_sep, line_sep * 2]))
    return [
        (n * 7 - 9, "same.csv", _timestamp_at(dates[-n], 1), text)
        for n, text in enumerate(contents)
    ]


def _generate_requests(rng: random.Random, dates: list[dt.date]) -> list[tuple]:
    def generate_date_string() -> str | None:
        edge_cases = [
            None,
            None,
            "",
            "soon",
            "2025-02-30",
            "2025-9-1",
            "0001-01-01",
            "9999-12-31",
        ]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.4
            else str(rng.choice(dates[-80:]))
        )

    ticker_pool = [*TICKERS, "ZUXQA", "ZUXQA", "UNPRICED", None]
    requests = [
        (None, None, None),
        ([], None, None),
        ([None], None, None),
        (["UNPRICED"], None, None),
    ]
    requests += [
        (["AAA", "É"], None, None),
        (["É", "AAA", "É"], "2025-10-01", "2025-10-24"),
    ]
    requests += [(["AAA,É"], None, None)]
    for _ in range(60):
        requests.append(
            (
                rng.choices(ticker_pool, k=rng.randint(1, 6)),
                generate_date_string(),
                generate_date_string(),
            )
        )
    requests += [(tickers[::-1], start, end) for tickers, start, end in requests[-15:]]
    ids = rng.sample(range(10**6), len(requests))
    return [
        (n, _timestamp_at(rng.choice(dates), 18), *request)
        for n, request in zip(ids, requests, strict=True)
    ]


def _generate_scores(rng: random.Random, dates: list[dt.date]) -> list[tuple]:
    rows = []
    for score_id in rng.sample(range(10**9), 900):
        date = rng.choice(dates[-120:]) + dt.timedelta(rng.choice([0, 0, 1]))
        score = rng.choice(
            [None, NAN, INF, -1.0, 30.0, 70.0, *[rng.uniform(0, 100)] * 14]
        )
        published_at = _timestamp_at(
            date, rng.choice([-30, 0, 2.5, 18, 18, 23.999, 400])
        )
        ticker = rng.choice([*TICKERS, *["ZUXQA"] * 12, "UNPRICED"])
        rows.append((score_id, rng.choice(MODELS), ticker, date, score, published_at))
    return rows + rows[:40]


def _generate_rules() -> list[tuple]:
    bands = [
        (None, 30.0, 1.0),
        (70.0, NAN, -1.0),
        (NAN, None, 0.5),
        (60.0, 40.0, 1.0),
        (0.0, INF, 2.0),
        (-INF, 0.0, 1.0),
        (INF, None, 1.0),
        (None, None, 0.0),
        (None, None, NAN),
        (30.0, 70.0, INF),
    ]
    names = ["rsi", "RSI", "ret_1d", "retired", "drift", "Drift"]
    rules = [(name, *band) for name in names for band in bands]
    return [(rule_id, *rule) for rule_id, rule in enumerate(rules)]


def build(seed: int) -> dict[str, list[tuple]]:
    """Generate randomly ordered rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    dates = _generate_dates(rng)
    market_returns = [rng.gauss(0, 0.006) for _ in dates]
    prices = [
        (ticker, date, close)
        for ticker in TICKERS
        for date, close in zip(
            dates, _generate_closes(rng, ticker, market_returns), strict=True
        )
        if close is not ...
    ]
    new_ticker_prices = [("NEW", date, 5.0 + rng.random()) for date in dates[-10:]]
    ticker_pool = [*TICKERS, "ZUXQA", "ZUXQA", "UNPRICED", None]
    tables = {
        "price_history": [row for row in prices if row[1] <= LAST_STORED],
        "bars": _generate_bars(rng, prices + new_ticker_prices),
        "constituent_pages": _generate_pages(rng, dates),
        "price_files": _generate_csv_files(rng, dates),
        "price_requests": _generate_requests(rng, dates),
        "watchlists": [
            *(
                (rng.choice([0, 0, *range(12)]), rng.choice(ticker_pool))
                for _ in range(90)
            ),
            *[(20, None), (21, "UNPRICED"), (22, "AAA"), (23, "TWIN1"), (23, "TWIN2")],
        ],
        "listings": [
            (
                ticker,
                rng.choice(["Ærø Works", None]),
                "Twins" if "TWIN" in ticker else sector,
            )
            for ticker, sector in zip(TICKERS[1:], rng.choices(SECTORS, k=len(TICKERS)))
        ],
        "model_scores": _generate_scores(rng, dates),
        "strategy_rules": _generate_rules(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
