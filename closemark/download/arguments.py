"""Parse and validate download arguments before any request is sent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closemark.functions.dates import date_key, utc_date
from closemark.functions.parsing import parse_date
from closemark.functions.structs import evaluate_fields_once
from closemark.functions.text import first_csv_field, is_non_empty, strip_white_space
from closemark.operators.lookup import Lookup
from closemark.operators.running import with_row_number

# The optional header of a ticker list, and the length of the default date window.
LIST_HEADER = "TICKER"
DEFAULT_WINDOW_DAYS = 90


def read_ticker_list(spark: SparkSession, path: str, fetch_id: int) -> DataFrame:
    """Read a manually maintained ticker list as numbered lines tagged with ``fetch_id``."""
    text = F.regexp_replace("value", r"^\x{FEFF}", "")
    lines_df = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.split(text, r"\r\n?|\n"))
    )
    return lines_df.selectExpr(
        f"{fetch_id:d}L AS fetch_id", "pos + 1 AS line_no", "col AS line_text"
    )


def normalize_symbols(lines_df: DataFrame) -> DataFrame:
    """Return each download's distinct uppercase symbols, with their first line number and occurrence count."""
    symbol = F.upper(strip_white_space(first_csv_field(F.col("line_text")))).alias(
        "symbol"
    )
    is_header = (F.col("line_no") == 1) & (F.col("symbol") == LIST_HEADER)
    return (
        lines_df.withColumn("line_text", strip_white_space("line_text"))
        .select("fetch_id", "line_no", evaluate_fields_once(F.struct(symbol)))
        .filter(is_non_empty("symbol") & ~is_header)
        .groupBy("fetch_id", "symbol")
        .agg(F.min("line_no").alias("first_line"), F.count("*").alias("times_listed"))
    )


def with_list_position(symbols_df: DataFrame) -> DataFrame:
    """Add each symbol's 1-based ``list_position``, in order of first appearance in its list."""
    numbered_df = with_row_number(
        symbols_df, ["fetch_id"], ["first_line"], "list_position"
    )
    return numbered_df.withColumn("list_position", F.col("list_position").cast("int"))


def validate_symbol_limit(symbols_df: DataFrame, max_symbols: int) -> None:
    """Raise ValueError if any ticker list exceeds the vendor's symbol limit."""
    oversized = (
        symbols_df.groupBy("fetch_id")
        .count()
        .filter(F.col("count") > max_symbols)
        .first()
    )
    if oversized:
        raise ValueError(
            f"List {oversized.fetch_id} has {oversized['count']} symbols; the limit is {max_symbols}."
        )


def resolve_date_windows(
    downloads_df: DataFrame, default_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Resolve each download's inclusive date window. Invalid windows get null dates and an error ``status``.

    The end defaults to the request date, and the start to ``default_days`` before the end.
    """

    def parse_date_or_default(col_name: str, default: Column) -> Column:
        return F.when(is_non_empty(col_name), parse_date(F.col(col_name))).otherwise(
            default
        )

    with_end_df = downloads_df.withColumn(
        "last_day", parse_date_or_default("end_arg", utc_date("requested_at"))
    )
    bounds_df = with_end_df.withColumn(
        "first_day",
        parse_date_or_default("start_arg", F.date_sub("last_day", default_days)),
    )
    return bounds_df.selectExpr(
        "fetch_id",
        "CASE WHEN first_day <= last_day THEN 'ok' WHEN first_day > last_day THEN 'start_after_end'"
        " ELSE 'bad_date' END AS status",
        "if(first_day <= last_day, first_day, NULL) AS start_date",
        "if(first_day <= last_day, last_day, NULL) AS end_date",
    ).withColumns(
        {"start_key": date_key("start_date"), "end_key": date_key("end_date")}
    )


def plan_requests(symbols_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Build one request per symbol for each download with a valid date window."""
    valid_windows_df = windows_df.filter("status = 'ok'").select(
        "fetch_id", "start_key", "end_key"
    )
    return Lookup(valid_windows_df, ["fetch_id"]).attach(
        symbols_df.select("fetch_id", "symbol", "first_line")
    )
