"""Spark session defaults, library settings and session utilities."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A daily run or a micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_PARALLEL_ACTIONS = 32
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_PARALLELISM = 16


class IntSetting(NamedTuple):
    """An integer setting read from the session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_LIMIT_BYTES = IntSetting(
    "spark.closemark.broadcastLimitBytes", 64 * 1024 * 1024
)
HOT_KEY_MIN_ROWS = IntSetting("spark.closemark.hotKeyMinRows", 50_000)
SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults. The library also works with your own session."""
    builder = SparkSession.builder.appName("closemark").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Limit the session's file listing parallelism based on its core count, unless already configured.

    By default Spark starts one task per file, up to 10,000, and the overhead far exceeds the listing itself.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY,
            max(spark.sparkContext.defaultParallelism, _MIN_LISTING_PARALLELISM),
        )


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so one can start while another's last tasks finish.

    All actions complete before the first failure is raised, so no writes continue in the background.
    """
    with ThreadPoolExecutor(max_workers=_MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def measure(df: DataFrame, /, **metrics: Column) -> Row:
    """Compute aggregate metrics over all rows in a single pass, without a shuffle."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    observed_df.write.save(format="noop", mode="append")
    return Row(**observation.get)


def count_rows(**tables: DataFrame) -> dict[str, int]:
    """Return the row count of each table, using a single query."""
    labels_df = reduce(
        DataFrame.union,
        (df.select(F.lit(name).alias("name")) for name, df in tables.items()),
    )
    return dict.fromkeys(tables, 0) | dict(labels_df.groupBy("name").count().collect())


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job's row counts, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
