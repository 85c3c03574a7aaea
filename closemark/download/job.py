"""Download job: fetch each planned symbol, write valid responses to the landing folder, and summarise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closemark.download.screening import OK, validate_responses
from closemark.download.vendors import REQUEST_KEY, Vendor
from closemark.operators.lookup import Lookup
from closemark.sources.landing import save_files, safe_storage_path
from closemark.sources.price_csv import window_file_name

# Symbol limit for a serial download. Longer lists are flagged in the summary but still fetched.
SERIAL_LIST_LIMIT = 7


def ask(
    requests_df: DataFrame, vendor: Vendor, connections: int | None = None
) -> DataFrame:
    """Lazily fetch and validate the response to each distinct request. Every evaluation calls the vendor."""
    return validate_responses(
        vendor.ask(
            requests_df,
            connections or requests_df.sparkSession.sparkContext.defaultParallelism,
        )
    )


def land_responses(responses_df: DataFrame, folder: str) -> DataFrame:
    """Write each valid body to ``folder`` when the result is evaluated, and add ``file_name`` and ``file_bytes``.

    Invalid file names, such as those containing a slash, are mapped to a safe path. The reader restores them.
    """
    named_df = responses_df.withColumn(
        "file_name", F.when(F.col("outcome") == OK, window_file_name(*REQUEST_KEY))
    )
    return save_files(
        named_df.withColumn("path", safe_storage_path(F.col("file_name"))),
        folder,
        "path",
        "body",
    ).drop("path")


def join_responses(requests_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Eagerly evaluate ``responses_df`` once and join it to the requests, dropping the body."""
    return Lookup(responses_df.drop("body"), REQUEST_KEY).attach(requests_df)


def fetch(
    requests_df: DataFrame, vendor: Vendor, connections: int | None = None
) -> DataFrame:
    """Send the requests and return each with its ``outcome``. Duplicates across downloads are sent once."""
    return join_responses(requests_df, ask(requests_df, vendor, connections))


def fetch_and_land(
    requests_df: DataFrame, vendor: Vendor, folder: str, connections: int | None = None
) -> DataFrame:
    """Like :func:`fetch`, but also write valid responses to ``folder``."""
    return join_responses(
        requests_df, land_responses(ask(requests_df, vendor, connections), folder)
    )


def summarize(
    windows_df: DataFrame, symbols_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    """Return one row per download with an ``exit_code``: 0 on success, 1 on a startup error, 2 if incomplete.

    ``skipped_symbols`` lists the symbols to retry.
    """
    is_success = F.col("outcome") == OK
    symbol_counts_df = symbols_df.groupBy("fetch_id").agg(F.count("*").alias("listed"))
    results_df = outcomes_df.groupBy("fetch_id").agg(
        F.count_if(is_success).alias("downloaded"),
        F.count_if(~is_success).alias("skipped"),
        _join_symbols_in_list_order(is_success).alias("downloaded_symbols"),
        _join_symbols_in_list_order(~is_success).alias("skipped_symbols"),
    )
    return (
        windows_df.select("fetch_id", "status")
        .join(symbol_counts_df, "fetch_id", "left")
        .join(results_df, "fetch_id", "left")
        .fillna(
            {
                "listed": 0,
                "downloaded": 0,
                "skipped": 0,
                "downloaded_symbols": "",
                "skipped_symbols": "",
            }
        )
        .withColumn(
            "startup_error",
            F.expr("if(listed = 0, 'no_tickers', nullif(status, 'ok'))"),
        )
        .selectExpr(
            "fetch_id",
            "listed",
            f"listed > {SERIAL_LIST_LIMIT} AS over_limit",
            "startup_error",
            "downloaded + skipped AS attempted",
            "downloaded",
            "skipped",
            "downloaded_symbols",
            "skipped_symbols",
            "CASE WHEN startup_error IS NOT NULL THEN 1 WHEN skipped > 0 THEN 2 ELSE 0 END AS exit_code",
        )
    )


def _join_symbols_in_list_order(condition: Column) -> Column:
    entries = F.sort_array(
        F.collect_list(F.when(condition, F.struct("first_line", "symbol")))
    )
    return F.array_join(entries["symbol"], ",")
