"""Watch a directory for price files, upsert them into bronze, and refresh silver and gold.

Rows are deduplicated by ticker and date using their own values, regardless of processing order. The
highest-precedence rows so far are tracked in a separate state table, because any incoming row replaces
pre-existing history in bronze, regardless of that history's metadata.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closemark.layers import bronze
from closemark.layers.tables import BRONZE_PRICES, DATA_TABLES
from closemark.operators.lookup import Lookup
from closemark.plans.bulk_job import ARCHIVE_PRICES, UNREADABLE_ARCHIVES
from closemark.plans.deployment import STATE, Deployment
from closemark.plans.refresh_job import refresh_after_prices
from closemark.plans.silver_job import KNOWN_SYMBOLS
from closemark.session import run_in_parallel, utc_now
from closemark.sources.archives import extract_archives, list_archives
from closemark.sources.price_csv import read_window_files
from closemark.sources.tables import Field, TableSpec, partition_by_month
from closemark.streaming.batches import AVAILABLE_NOW, Pace, start, prepare_upserts

ARCHIVE_PRECEDENCE = (
    "_ingested_at",
    "archive_name",
    "member_path",
    *bronze.BAR_PRECEDENCE,
)

LATEST_WINDOW_BARS = TableSpec(
    STATE,
    "window_file_winners",
    "The best row so far per ticker and date among the arrived price files.",
    (
        *BRONZE_PRICES.fields,
        Field("_window_end", "string", "End of the file's download window."),
    ),
    partition_by_month("date"),
)
LATEST_ARCHIVE_BARS = TableSpec(
    STATE,
    "archive_winners",
    "The best row so far per ticker and date among the arrived archives.",
    ARCHIVE_PRICES.fields,
    partition_by_month("date"),
)
PROCESSED_ARCHIVES = TableSpec(
    STATE,
    "taken_archives",
    "The archives that the stream has dealt with.",
    UNREADABLE_ARCHIVES.fields[:1],
)


def watch_price_files(
    deployment: Deployment,
    clock: Callable[[], datetime] = utc_now,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Ingest new files from the landing directory. A late-arriving older window does not overwrite a newer one."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        now = clock()
        incoming_df = bronze.with_window_end(batch_df).withColumn(
            "_ingested_at", F.lit(now)
        )
        _merge_and_refresh(
            deployment,
            incoming_df,
            LATEST_WINDOW_BARS,
            bronze.WINDOW_PRECEDENCE,
            "_source_file",
            now,
        )

    bars_df = read_window_files(
        pace.reader(deployment.spark), deployment.landing_folder
    )
    return start(
        deployment,
        "price_files",
        bars_df,
        process_batch,
        [*DATA_TABLES, KNOWN_SYMBOLS, LATEST_WINDOW_BARS],
        pace,
    )


def watch_archives(
    deployment: Deployment,
    archive_dir: str,
    delivery_log: DataFrame | None = None,
    clock: Callable[[], datetime] = utc_now,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Ingest new ZIP archives and quarantine unreadable ones. For duplicate bars, keep the one that landed last.

    The landing time is the file's modification time. Copying changes that, so a ``delivery_log`` of
    ``archive_name`` and ``landed_at`` takes precedence for the archives it lists.

    Spark's file source ignores names such as ``_retry.zip``, so this stream uses a rate source as a timer. On each
    trigger a task lists the directory, and a state table, written last, records the processed archives.
    """
    processed_table = deployment.table(PROCESSED_ARCHIVES)

    def quarantine_archives(unreadable_df: DataFrame) -> None:
        if not unreadable_df.isEmpty():
            deployment.table(UNREADABLE_ARCHIVES).upsert(
                unreadable_df, ["archive_name"]
            )

    def ingest_archives(archives_df: DataFrame) -> None:
        bars_df, unreadable_df = extract_archives(archives_df)
        incoming_df = _get_landing_times(archives_df, delivery_log).attach(bars_df)
        source_file_expr = "concat(archive_name, '/', member_path)"
        run_in_parallel(
            deployment.spark,
            lambda: quarantine_archives(unreadable_df),
            lambda: _merge_and_refresh(
                deployment,
                incoming_df,
                LATEST_ARCHIVE_BARS,
                ARCHIVE_PRECEDENCE,
                source_file_expr,
                clock(),
            ),
        )
        processed_table.append(archives_df)

    def poll_archives(_tick_df: DataFrame, _: int) -> None:
        unprocessed_df = list_archives(deployment.spark, archive_dir).join(
            processed_table.read(), "archive_name", "left_anti"
        )
        new_archives = Lookup(
            unprocessed_df,
            ["archive_name"],
            batches=F.floor(F.sum("bytes") / pace.max_batch_bytes) + 1,
        )
        num_batches = min(new_archives.measured.batches or 0, new_archives.count)
        for batch_index in range(num_batches):
            ingest_archives(
                new_archives.rows.filter(
                    F.pmod(F.xxhash64("archive_name"), F.lit(num_batches))
                    == batch_index
                )
            )

    ticks_df = deployment.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    output_specs = [
        *DATA_TABLES,
        KNOWN_SYMBOLS,
        LATEST_ARCHIVE_BARS,
        PROCESSED_ARCHIVES,
    ]
    return start(
        deployment, "archive_ticks", ticks_df, poll_archives, output_specs, pace
    )


def _get_landing_times(
    archives_df: DataFrame, delivery_log: DataFrame | None
) -> Lookup:
    landing_times_df = archives_df.selectExpr(
        "archive_name", "landed_at AS _ingested_at"
    )
    if delivery_log is not None:
        joined_df = landing_times_df.join(
            delivery_log.select("archive_name", "landed_at"), "archive_name", "left"
        )
        landing_times_df = joined_df.selectExpr(
            "archive_name", "coalesce(landed_at, _ingested_at) AS _ingested_at"
        )
    return Lookup(landing_times_df, ["archive_name"])


def _merge_and_refresh(
    deployment: Deployment,
    incoming_df: DataFrame,
    state_spec: TableSpec,
    precedence: Sequence[str],
    source_file_expr: str,
    now: datetime,
) -> None:
    state_table = deployment.table(state_spec)
    prices_table = deployment.table(BRONZE_PRICES)
    upserts = prepare_upserts(state_table, incoming_df, bronze.PRICE_KEY, precedence)
    new_prices_df = upserts.rows.withColumn(
        "_source_file", F.expr(source_file_expr)
    ).select(*BRONZE_PRICES.columns)
    prices_table.replace_keys(upserts, new_prices_df, upserts.measured.within)
    # Failing when there are no tickers would replay this batch forever and block the files that add one.
    with suppress(bronze.NoTickersError):
        refresh_after_prices(deployment, new_prices_df, now)
    state_table.replace_keys(upserts, upserts.rows, upserts.measured.within)
