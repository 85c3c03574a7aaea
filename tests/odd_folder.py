"""Generate a small synthetic edge-case dataset that is far dirtier than real data.

It has nulls in every nullable column, NaN and infinite prices, ties on every ordering column, and in each
table one hot key that accounts for about a third of the rows.
"""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closemark.sources.schemas import INPUT_TABLE_SCHEMAS
from tests.builders import BULK_HEADER, INF, NAN, WINDOW_HEADER, utc, zipped

PRICED_SYMBOLS = [
    "HOT.US",
    "TWIN.US",
    "^IDX",
    "A+B.US",
    "a b.us",
    "ÖL.DE",
    "FLAT.US",
    "LATE.US",
    "HALT.US",
]
SYMBOLS = [
    *PRICED_SYMBOLS,
    "NOCLOSE.US",
    "NEW.US",
    "ZIP.US",
    "ZZZZ.US",
    " hot.us ",
    "",
    None,
]
BOOKS = ["A", "a", "A ", "松", "😀", "ｚ", "", None]
DAYS = [date(2025, 8, 1) + timedelta(days=n) for n in range(153) if (n + 4) % 7 < 5]
SPLITS = {
    ("A+B.US", DAYS[20]): 1 / 2,
    ("A+B.US", DAYS[60]): 1 / 3,
    ("ÖL.DE", DAYS[50]): 4,
}


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    tables = {
        "market_prices_raw": _generate_prices(rng),
        "trades_raw": _tickets(rng, 1500, 700),
        "trade_batch": _tickets(rng, 300, 900),
        "price_files": _generate_price_files(rng),
        "bulk_files": [
            {"file_path": path, "content": text}
            for path, text in _generate_bulk_files(rng).items()
        ],
        "bulk_archives": _generate_archives(rng),
        "run_audit": _generate_audit_rows(rng),
        **_generate_downloads(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLE_SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _maybe_edge_case(rng, default, edge_cases, probability=0.08):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_timestamp(rng):
    return rng.choice(
        [
            utc(2025, 8, 31, 23, 59, 59),
            utc(2025, 9, 1),
            utc(2025, 11, 15, 12),
            utc(2026, 2, 1),
        ]
    )


def _generate_prices(rng):
    market_returns = [rng.gauss(0, 0.02) for _ in DAYS]
    rows = []
    for ticker in [*PRICED_SYMBOLS, "NOCLOSE.US", "", None]:
        price = 50.0
        tracks_market = ticker in ("HOT.US", "TWIN.US", "^IDX")
        active_range = {"LATE.US": slice(70, None), "HALT.US": slice(30)}.get(
            ticker, slice(None)
        )
        for day, market_return in list(zip(DAYS, market_returns))[active_range]:
            price *= (
                1
                if ticker == "FLAT.US"
                else 1 + market_return + rng.gauss(0, 0.003 if tracks_market else 0.02)
            )
            price *= SPLITS.get((ticker, day), 1)
            for _ in range(1 if tracks_market else rng.choice([0, 1, 1, 1, 1, 1, 2])):
                invalid_prices = [None, 0.0, -1.0, NAN, INF]
                close = _maybe_edge_case(
                    rng, round(price, 2), invalid_prices, 0 if tracks_market else 0.06
                )
                rows.append(
                    {
                        "ticker": ticker,
                        "date": _maybe_edge_case(
                            rng, day, [None], 0 if tracks_market else 0.02
                        ),
                        "open": _maybe_edge_case(rng, round(price, 1), invalid_prices),
                        "high": _maybe_edge_case(rng, round(price + 2), invalid_prices),
                        "low": _maybe_edge_case(rng, round(price - 2), invalid_prices),
                        "close": None if ticker == "NOCLOSE.US" else close,
                        "volume": _maybe_edge_case(
                            rng, rng.randint(1_000, 9_000), [None, 0, -5, 2**40]
                        ),
                        "_source_file": f"{ticker}_20250101_20991231.csv",
                        "_ingested_at": _random_timestamp(rng),
                    }
                )
    revisions = [
        {**rows[3], "close": rows[3]["close"] + rng.choice([0, 0.01])}
        for _ in range(len(rows) // 2)
    ]
    return rows + revisions


def _tickets(rng, count, n_trade_ids):
    def make_trade():
        day = date(2025, 7, 25) + timedelta(days=rng.randrange(170))
        timestamp = f"{day} {rng.choice(['00:00:00', '10:00:00', '10:00:05', '23:59:59.999999'])}"
        edge_case_timestamps = [
            None,
            "",
            "soon",
            "2025-02-30 10:00:00",
            f"{day} 25:00:00",
            f" {day}\t",
            f"{day}T23:30:00-05:00",
        ]
        row = {
            "trade_id": _maybe_edge_case(
                rng, f"T{rng.randrange(n_trade_ids)}", [None, "", " ", "t1"]
            ),
            "version": _maybe_edge_case(
                rng, rng.choice([1, 1, 1, 2, 3]), [None, 0, -1, 2**31 - 1]
            ),
            "symbol": rng.choice(SYMBOLS),
            "side": _maybe_edge_case(
                rng, rng.choice(["BUY", "SELL"]), [None, "buy", "BUY "]
            ),
            "qty": _maybe_edge_case(
                rng,
                str(10 * rng.randint(1, 4)),
                [None, "0", "-3", "1.0", "+7", " 08\n", "９", "9" * 20],
            ),
            "price": _maybe_edge_case(
                rng,
                str(rng.randint(180, 220) / 4),
                [None, "NaN", "inf", "-Inf", "$5", "5e1", ".5", "0"],
            ),
            "trade_ts": _maybe_edge_case(rng, timestamp, edge_case_timestamps),
            "book": rng.choice(BOOKS),
            "_ingested_at": _random_timestamp(rng),
        }
        burst_fields = {
            "qty": "10",
            "price": "50",
            "trade_ts": f"2025-09-01 10:00:{rng.choice([0, 0, 5, 11]):02d}",
        }
        hot_key_fields = {
            "symbol": "HOT.US",
            "book": None,
            **_maybe_edge_case(rng, {}, [burst_fields], 0.3),
        }
        return {**row, **hot_key_fields} if rng.random() < 1 / 3 else row

    rows = [make_trade() for _ in range(count)]
    amendments = [
        {**make_trade(), "trade_id": "BUSY", "version": rng.randrange(100)}
        for _ in range(count // 8)
    ]
    return rows + amendments + [{**rows[0], "trade_id": None}] * (count // 2)


def _generate_malformed_csv(rng, header, rows):
    def maybe_corrupt_row(fields):
        i = rng.randrange(1, len(fields))
        corrupted = [
            [*fields[:i], value, *fields[i + 1 :]]
            for value in ("", "n/a", "9.5", '"1,000"', f'"{fields[i]}"')
        ]
        return ",".join(
            _maybe_edge_case(
                rng,
                fields,
                [*corrupted, fields[:i], [*fields, "extra"], [""], ["", *fields[1:]]],
                0.2,
            )
        )

    return rng.choice(["\n", "\r\n"]).join(
        [*rng.choice([[], ["", " "]]), header, *map(maybe_corrupt_row, rows), ""]
    )


def _values(rng):
    return ["49", "52", "48", str(rng.randint(196, 204) / 4), str(rng.randint(1, 3))]


def _generate_price_files(rng):
    names = [
        f"{ticker}_20251201_{end}.csv"
        for ticker in [*PRICED_SYMBOLS[:6], "NEW.US"]
        for end in (20251231, 20260109)
    ]
    names += [
        "HOT.US_20251001_20260109.csv",
        "notes 100%.txt",
        "HOT.US_20251201_20260109.CSV",
        "_a=b.csv",
        ".x.csv",
    ]
    contents = {
        name: _generate_malformed_csv(
            rng,
            WINDOW_HEADER,
            [[str(day), *_values(rng)] for day in rng.choices(DAYS[-40:], k=30)],
        )
        for name in names
    }
    contents |= {
        "EMPTY.US_20260101_20260102.csv": "",
        "PAGE.US_20260101_20260102.csv": "<html>\n<p>wait, please</p>",
    }
    return [
        {"file_name": name, "content": text, "landed_at": _random_timestamp(rng)}
        for name, text in contents.items()
    ]


def _generate_bulk_files(rng):
    def make_csv(ticker):
        days = rng.choices([date(2025, 1, 2), *DAYS[-30:]], k=25)
        return _generate_malformed_csv(
            rng,
            BULK_HEADER,
            [[ticker, "D", f"{day:%Y%m%d}", "0", *_values(rng), "0"] for day in days],
        )

    ticker_by_path = {
        "top.txt": "FLAT.US",
        "us/big stocks/1/hot.us.txt": "HOT.US",
        "us/year=2025/hot [2].txt": "HOT.US",
        "us/50% off/a+b.us.txt": "A+B.US",
        "öl/^zip.txt": "ZIP.US",
        "us/old.txt.bak": "TWIN.US",
        "us/_drafts/twin.txt": "TWIN.US",
        "us/.twin.txt": "TWIN.US",
    }
    return {path: make_csv(ticker) for path, ticker in ticker_by_path.items()} | {
        "us/empty.txt": "",
        "us/head.txt": BULK_HEADER,
    }


def _generate_archives(rng):
    contents = {
        f"drop {i}+%41.zip": zipped({"us/": "", **_generate_bulk_files(rng)})
        for i in range(5)
    }
    contents |= {
        "cut.zip": zipped(_generate_bulk_files(rng))[:-30],
        "bare.zip": zipped({}),
    }
    return [
        {"archive_name": name, "content": data, "landed_at": _random_timestamp(rng)}
        for name, data in contents.items()
    ]


def _generate_audit_rows(rng):
    rows = []
    for i in range(330):
        run = {
            "run_id": f"{rng.getrandbits(64):016x}",
            "catalog": rng.choice(["main", "main", "Main", f"desk{i % 9}"]),
            "run_ts": utc(2025, 7, 1) + timedelta(days=rng.randrange(60)),
            "env": "",
            "run_date": "someday",
        }
        for task in _maybe_edge_case(
            rng,
            ["bronze", "silver", "gold"],
            [["bronze", "Silver", "gold"], ["silver"]],
            0.3,
        ):
            counts = {
                name: rng.choice([0, 10, 20, 100])
                for name in ("rows_in", "rows_out", "rejects", "duplicates")
            }
            rows.append({**run, **counts, "task": task, "schema": task})
    return rows


def _generate_downloads(rng):
    dates = [
        None,
        "",
        "2025-12-1",
        "2025-12-01",
        "2025-12-31",
        "2025-12-31",
        "2025-02-30",
        " 2025-12-01",
        "1/12/2025",
    ]
    lines = [
        "ticker",
        "Ticker,name",
        "hot.us",
        "\tHOT.US\N{NO-BREAK SPACE}",
        '"a, b",c',
        "öl.de",
        "^idx",
    ]
    lines += [",x", "", " "]
    bodies = [
        None,
        "",
        " \r\n",
        f"\n{WINDOW_HEADER}\nö",
        WINDOW_HEADER.upper(),
        "No data",
        "wait\rdate",
        "validate",
    ]
    return {
        "fetch_requests": [
            {
                "fetch_id": fetch_id,
                "requested_at": utc(2025, 12, 31, 23, 30),
                "start_arg": rng.choice(dates) if fetch_id else None,
                "end_arg": rng.choice(dates) if fetch_id else None,
            }
            for fetch_id in range(40)
        ],
        "ticker_lines": [
            {
                "fetch_id": fetch_id,
                "line_no": i + 1,
                "line_text": _maybe_edge_case(rng, rng.choice(lines), [f"s{i}"], 0.4),
            }
            for fetch_id in range(42)
            for i in range(rng.randrange(6) if fetch_id else 70)
        ],
        "fetch_responses": [
            {
                "response_id": response_id,
                "ticker": rng.choice(["HOT.US", "A, B", "ÖL.DE", "^IDX", "TICKER"]),
                "start_key": rng.choice(["20251002", "20251201", "20251231"]),
                "end_key": rng.choice(["20251231", "20251201"]),
                "http_status": _maybe_edge_case(rng, 200, [None, 206, 429], 0.2),
                "body": rng.choice(bodies),
                "received_at": _random_timestamp(rng),
            }
            for response_id in range(90)
        ],
    }
