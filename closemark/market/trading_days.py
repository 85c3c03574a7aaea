"""Trading calendar, forward filling and detection of missing trading days per symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.functions.dates import date_key
from closemark.market.bars import symbol_date_window
from closemark.scratch import materialize
from closemark.session import create_local_df
from closemark.sources.price_csv import window_file_name


class TradingCalendar:
    """The distinct dates of a DataFrame, indexed chronologically from 0.

    The calendar has one row per day regardless of the number of symbols, so it is small enough to collect and broadcast.
    """

    def __init__(self, rows: DataFrame):
        days = sorted(
            day for (day,) in rows.select(F.unix_date("date")).distinct().collect()
        )
        entries = [{"day": day, "number": index} for index, day in enumerate(days)]
        self.length = len(days)
        self._days = create_local_df(rows.sparkSession, entries, "day int, number int")

    def number(self, rows: DataFrame, date_col: str, output_col: str) -> DataFrame:
        """Add the trading day index for ``date_col``. Rows whose date is not in the calendar are dropped."""
        return rows.join(self._named(date_col, output_col), date_col)

    def date(self, rows: DataFrame, index_col: str, output_col: str) -> DataFrame:
        """Add the date for the trading day index in ``index_col``."""
        return rows.join(self._named(output_col, index_col), index_col)

    def _named(self, date_col: str, index_col: str) -> DataFrame:
        return F.broadcast(
            self._days.selectExpr(
                f"date_from_unix_date(day) AS {date_col}", f"number AS {index_col}"
            )
        )


def forward_fill_closes(closes: DataFrame) -> DataFrame:
    """Forward-fill closes to cover every trading day from each symbol's first bar onward."""
    calendar, spans = _compute_bar_spans(closes)
    filled_closes = spans.selectExpr(
        "symbol",
        "close",
        "date AS close_date",
        "explode(sequence(own_day, last_day)) AS day",
    )
    return calendar.date(filled_closes, "day", "date").selectExpr(
        "symbol",
        "date",
        "close",
        "close_date",
        "datediff(date, close_date) AS age_days",
    )


def build_refetch_plan(closes: DataFrame) -> DataFrame:
    """Return each range of missing trading days after a symbol's first bar, with the file needed to backfill it."""
    calendar, spans = _compute_bar_spans(closes)
    gaps = spans.filter("last_day > own_day").selectExpr(
        "symbol", "own_day + 1 AS first_day", "last_day"
    )
    return calendar.date(
        calendar.date(gaps, "first_day", "gap_start"), "last_day", "gap_end"
    ).select(
        "symbol",
        "gap_start",
        "gap_end",
        F.expr("bigint(last_day - first_day + 1) AS missing_days"),
        (F.col("last_day") == calendar.length - 1).alias("open_ended"),
        window_file_name("symbol", date_key("gap_start"), date_key("gap_end")).alias(
            "file_name"
        ),
    )


def _compute_bar_spans(closes: DataFrame) -> tuple[TradingCalendar, DataFrame]:
    """Return the calendar and each bar with its trading day index and the last index before the symbol's next bar."""
    closes = materialize(closes)
    calendar = TradingCalendar(closes)
    next_bar_day = F.lead("own_day", default=calendar.length).over(symbol_date_window())
    return calendar, calendar.number(closes, "date", "own_day").withColumn(
        "last_day", next_bar_day - 1
    )
