"""Streaming queries that ingest, validate and aggregate a feed of raw trade tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closemark.functions.dates import utc_date, utc_hour_start
from closemark.layers import silver
from closemark.layers.bronze import LOAD_PRECEDENCE, TICKET_COLUMNS, TRADE_KEY
from closemark.layers.gold import QTY_TOTAL_TYPE
from closemark.layers.tables import (
    BOOK,
    BRONZE_INGESTED_AT,
    BRONZE_TRADES,
    REJECTION_REASON,
    TICKET_FIELDS,
    TRADE_FIELDS,
)
from closemark.operators.lookup import Lookup
from closemark.plans.deployment import Deployment
from closemark.session import run_in_parallel
from closemark.sources.schemas import RAW_TRADES_SCHEMA
from closemark.sources.tables import Field, TableSpec, partition_by_utc_month
from closemark.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    stream_latest_records,
    start,
    state_on_disk,
    prepare_upserts,
    with_superseded_rows,
)

_HOUR_START = Field("hour_start", "timestamp", "Start of the UTC hour of execution.")
_HOUR_KEY = ("book", "hour_start")

VALID_TICKETS = TableSpec(
    "silver",
    "tickets_valid",
    "Every streamed ticket that passed the rules, typed. Repeats and old versions stay.",
    (*TRADE_FIELDS, BRONZE_INGESTED_AT),
)
REJECTED_TICKETS = TableSpec(
    "silver",
    "tickets_quarantine",
    "Every streamed ticket that broke a rule, unchanged, with all its reasons.",
    (*TICKET_FIELDS, BRONZE_INGESTED_AT, REJECTION_REASON),
)
HOURLY_FLOW = TableSpec(
    "gold",
    "hourly_ticket_flow",
    "Valid tickets per book and hour of execution. A ticket that is sent again counts once.",
    (
        BOOK,
        _HOUR_START,
        Field(
            "tickets", "bigint", "Different tickets; each version of a trade is one."
        ),
        Field("corrections", "bigint", "Tickets with a version above 1."),
        Field(
            "ticket_qty",
            "bigint",
            "Total quantity of the tickets, or the largest bigint if it is more.",
        ),
    ),
    partition_by_utc_month("hour_start"),
)


def store_tickets(
    deployment: Deployment, feed: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the latest ingested record for each trade ID and version into the bronze trades table."""
    table = deployment.table(BRONZE_TRADES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.belongs_to_stream(batch_id):
            upserts, superseded = with_superseded_rows(table, batch_df, TRADE_KEY)
            table.replace_keys(
                superseded, upserts, superseded.measured.within, batch_id
            )
        else:
            # The state store does not track rows written by other jobs.
            upserts = prepare_upserts(
                table,
                batch_df.select(*BRONZE_TRADES.columns),
                TRADE_KEY,
                LOAD_PRECEDENCE,
            )
            table.replace_keys(upserts, upserts.rows)

    latest_df = stream_latest_records(
        pace.feed(deployment.spark, feed, RAW_TRADES_SCHEMA), TRADE_KEY, LOAD_PRECEDENCE
    )
    with state_on_disk(deployment.spark):
        return start(
            deployment, "store_tickets", latest_df, process_batch, [BRONZE_TRADES], pace
        )


def validate_tickets(
    deployment: Deployment, feed: str, known: Lookup, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each ticket exactly once to either the valid table or the quarantine table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = silver.validate_trades(batch_df, known)
        run_in_parallel(
            deployment.spark,
            lambda: deployment.table(VALID_TICKETS).append(
                silver.to_clean_trade_schema(silver.filter_valid_rows(validated_df)),
                batch_id,
            ),
            lambda: deployment.table(REJECTED_TICKETS).append(
                silver.get_quarantined_trades(validated_df), batch_id
            ),
        )

    raw_df = pace.feed(deployment.spark, feed, RAW_TRADES_SCHEMA)
    return start(
        deployment,
        "validate_tickets",
        raw_df,
        process_batch,
        [VALID_TICKETS, REJECTED_TICKETS],
        pace,
    )


def count_validation_results(deployment: Deployment) -> DataFrame:
    """Count stored tickets by load date and combination of rejection reasons (``''`` for valid tickets)."""
    valid_df = (
        deployment.table(VALID_TICKETS)
        .read()
        .selectExpr("_bronze_ingested_at", "'' AS rejection_reason")
    )
    rejected_df = deployment.table(REJECTED_TICKETS).read().select(*valid_df.columns)
    grouped = valid_df.union(rejected_df).groupBy(
        utc_date("_bronze_ingested_at").alias("load_date"), "rejection_reason"
    )
    return grouped.agg(F.count("*").alias("row_count"))


def count_hourly_flow(
    deployment: Deployment, feed: str, known: Lookup, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate valid, timestamped tickets and aggregate them by book and hour. Late tickets update past hours.

    Spark's state store holds a hash of each ticket. Deduplication uses an aggregation because, unlike
    ``dropDuplicates``, it combines large numbers of duplicates map-side before the shuffle.
    """
    flow_table = deployment.table(HOURLY_FLOW)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ticket_metrics_df = batch_df.selectExpr(
            *_HOUR_KEY,
            "1 AS tickets",
            "int(version > 1) AS corrections",
            "coalesce(qty_cast, 0) AS ticket_qty",
        )
        increments = Lookup(
            _aggregate_hourly_totals(ticket_metrics_df),
            _HOUR_KEY,
            within=HOURLY_FLOW.partitions_of(_HOUR_KEY),
        )
        existing_df = increments.matching(flow_table.read(increments.measured.within))
        totals_df = _aggregate_hourly_totals(existing_df.union(increments.rows))
        flow_table.replace_keys(
            increments, totals_df, increments.measured.within, batch_id
        )

    raw_df = pace.feed(deployment.spark, feed, RAW_TRADES_SCHEMA)
    ticket_hash = F.unhex(F.sha2(F.to_json(F.struct(*TICKET_COLUMNS)), 256)).alias(
        "ticket"
    )
    deduplicated_df = (
        silver.filter_valid_rows(silver.validate_trades(raw_df, known))
        .filter("ts_cast IS NOT NULL")
        # In a streaming query this is the micro-batch timestamp, which is stable across replays.
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(
            ticket_hash,
            "book",
            utc_hour_start("ts_cast").alias("hour_start"),
            "version",
            "qty_cast",
        )
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
    )
    with state_on_disk(deployment.spark):
        return start(
            deployment,
            "hourly_flow",
            deduplicated_df,
            process_batch,
            [HOURLY_FLOW],
            pace,
        )


def _aggregate_hourly_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(*_HOUR_KEY).agg(
        F.sum("tickets").alias("tickets"),
        F.sum("corrections").alias("corrections"),
        F.expr(
            f"bigint(least(sum(cast(ticket_qty AS {QTY_TOTAL_TYPE})), {2**63 - 1})) AS ticket_qty"
        ),
    )
