"""Shared streaming helpers for reading feeds, running micro-batches and preparing upserts."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from closemark.functions.dates import utc_month_number
from closemark.operators.lookup import Lookup
from closemark.operators.merge import select_upsert_rows
from closemark.operators.ranking import deduplicate_by_precedence
from closemark.plans.deployment import Deployment
from closemark.session import limit_listing_parallelism
from closemark.sources.tables import StoredTable, TableSpec


@dataclass(frozen=True)
class Pace:
    """Trigger, micro-batch size and compaction settings for a stream.

    Without an ``interval``, such as ``"1 minute"``, the stream processes all available data and then stops.
    """

    interval: str | None = None
    max_batch_bytes: int = 64 * 1024**3
    batches_per_compaction: int = 50

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        return spark.readStream.options(
            maxBytesPerTrigger=self.max_batch_bytes, maxFileAge="36500d"
        )

    def feed(self, spark: SparkSession, source_dir: str, schema: str) -> DataFrame:
        """Read the Parquet files arriving in ``source_dir`` as a streaming DataFrame."""
        return self.reader(spark).schema(schema).parquet(source_dir)


AVAILABLE_NOW = Pace()


def start(
    deployment: Deployment,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_specs: Iterable[TableSpec],
    trigger_config: Pace,
) -> StreamingQuery:
    """Start or resume the stream ``name``, periodically compacting the tables in ``output_specs``."""

    def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        if (batch_id + 1) % trigger_config.batches_per_compaction == 0:
            for spec in output_specs:
                deployment.table(spec).compact()

    # A file source lists each micro-batch's files in the session that defined it, for as long as the stream runs.
    limit_listing_parallelism(stream_df.sparkSession)
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_and_compact)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", deployment.progress_folder(name)).start()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, since their state outgrows the heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    original_provider = spark.conf.get(key)
    spark.conf.set(
        key,
        original_provider.replace(
            "HDFSBackedStateStoreProvider", "RocksDBStateStoreProvider"
        ),
    )
    try:
        yield
    finally:
        spark.conf.set(key, original_provider)


def prepare_upserts(
    table: StoredTable,
    incoming_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> Lookup:
    """Return the deduplicated incoming rows that are new or supersede those in ``table``, with their partitions."""
    partitions_expr = table.spec.partitions_of(keys)
    candidates = Lookup(
        deduplicate_by_precedence(incoming_df, keys, precedence),
        keys,
        within=partitions_expr,
    )
    if not table.exists():
        return candidates
    existing_df = candidates.matching(table.read(candidates.measured.within))
    return Lookup(
        select_upsert_rows(existing_df, candidates.rows, keys, precedence),
        keys,
        within=partitions_expr,
    )


def stream_latest_records(
    stream_df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Emit bronze rows that supersede all earlier rows for their key, at most one per key and micro-batch.

    The state store holds each key's highest-precedence row. A row that supersedes another has ``displaces`` set,
    and ``months`` lists its key's last two load months. A row that ties with the current one is not emitted.
    """
    # In a stream this is the micro-batch timestamp, which stays the same when the batch is replayed.
    with_age_df = stream_df.withColumn("age", -F.unix_micros(F.current_timestamp()))
    state_df = with_age_df.groupBy(*keys).agg(
        F.max(F.struct(*precedence, "age")).alias("winner"),
        F.min("age").alias("this_batch"),
        F.expr("max(age) > min(age) AS displaces"),
        F.slice(
            F.sort_array(F.collect_set(utc_month_number("_ingested_at")), asc=False),
            1,
            2,
        ).alias("months"),
    )
    return (
        state_df.filter("winner.age = this_batch")
        .select(*keys, "winner.*", "displaces", "months")
        .drop("age")
    )


def with_superseded_rows(
    table: StoredTable, latest_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Lookup]:
    """Return a :func:`stream_latest_records` micro-batch and the rows it supersedes in ``table``.

    The table is partitioned by load month. The number of superseded rows is known, so a full scan is needed
    only if some are missing from the months listed in the batch.
    """
    months_expr = F.array_union(
        *(
            F.collect_set(F.when(F.col("displaces"), F.get("months", index)))
            for index in (0, 1)
        )
    )
    incoming = Lookup(
        latest_df, keys, displacing=F.count_if("displaces"), months=months_expr
    )
    for partitions in (incoming.measured.months, None):
        existing_df = incoming.part("displaces").matching(table.read(partitions))
        superseded = Lookup(
            existing_df, keys, within=table.spec.partitions_of(existing_df.columns)
        )
        if superseded.count >= incoming.measured.displacing:
            break
    return incoming.rows.select(*table.spec.columns), superseded
