"""Builders for small test inputs. All trades, prices and files are synthetic, and some are deliberately invalid."""

import io
import zipfile
from datetime import date, datetime, timedelta, timezone

from pyspark.sql.types import StructType

from closemark.layers import silver
from closemark.session import create_local_df
from closemark.sources.schemas import RAW_PRICES_SCHEMA, RAW_TRADES_SCHEMA

WINDOW_HEADER = "Date,Open,High,Low,Close,Volume"
BULK_HEADER = "<TICKER>,<PER>,<DATE>,<TIME>,<OPEN>,<HIGH>,<LOW>,<CLOSE>,<VOL>,<OPENINT>"
NAN, INF = float("nan"), float("inf")


def utc(*parts) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2026-03-01 and day 7 is a Saturday. May fall outside March."""
    return date(2026, 3, 1) + timedelta(days=day_number - 1)


def load_time(day_number: int) -> datetime:
    return utc(2026, 3, 1) + timedelta(days=day_number - 1)


def frame(spark, schema: str, rows):
    columns = StructType.fromDDL(schema).names
    return create_local_df(
        spark,
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def ticket(trade_id="T1", version=1, loaded=20, **values) -> dict:
    defaults = dict(
        symbol="AAA.US",
        side="BUY",
        qty="10",
        price="99",
        trade_ts="2026-03-05 10:00:00",
        book="A",
    )
    return {
        "trade_id": trade_id,
        "version": version,
        **defaults,
        **values,
        "_ingested_at": load_time(loaded),
    }


def make_bar(ticker="AAA.US", on=5, close=100.0, loaded=20, **values) -> dict:
    defaults = dict(
        open=None, high=None, low=None, volume=None, _source_file="history.csv"
    )
    base_fields = {
        "ticker": ticker,
        "date": None if on is None else day(on),
        "close": close,
    }
    return {**base_fields, **defaults, **values, "_ingested_at": load_time(loaded)}


def raw_trades(spark, tickets):
    return frame(spark, RAW_TRADES_SCHEMA, tickets)


def raw_prices(spark, bars):
    return frame(spark, RAW_PRICES_SCHEMA, bars)


def checked(spark, tickets, bars=(make_bar(),)):
    return silver.validate_trades(
        raw_trades(spark, tickets), silver.known_symbols(raw_prices(spark, bars))
    )


def make_window_csv(closes: dict) -> str:
    return "\n".join(
        [
            WINDOW_HEADER,
            *(
                f"{day(day_number)},1,2,0.5,{close},100"
                for day_number, close in closes.items()
            ),
        ]
    )


def make_bulk_csv(ticker: str, closes: dict) -> str:
    lines = (
        f"{ticker},D,{day(day_number):%Y%m%d},000000,1,2,0.5,{close},100,0"
        for day_number, close in closes.items()
    )
    return "\n".join([BULK_HEADER, *lines])


def zipped(members: dict, compression=zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()
