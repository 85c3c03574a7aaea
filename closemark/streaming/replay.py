"""Replay historical data through a stream in batches, restarting the query for each batch."""

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closemark.sources.landing import write_files_to_folder

NUM_DELIVERIES = 3


class ReplaySource(NamedTuple):
    """Historical ``rows``, their arrival timestamp column, and a callback that writes a batch to ``folder``."""

    rows: DataFrame
    arrived_at: str
    folder: str
    deliver: Callable[[DataFrame], object]

    def in_arrival_order(self, num_batches: int) -> list[DataFrame]:
        """Split all rows by arrival time into two or more consecutive, disjoint batches of roughly equal size."""
        quantiles = [index / num_batches for index in range(1, num_batches)]
        cutoff_micros = self.rows.agg(
            F.percentile_approx(F.unix_micros(self.arrived_at), quantiles, 100)
        ).first()[0]
        after_cutoffs = [
            F.col(self.arrived_at) > F.timestamp_micros(F.lit(cutoff))
            for cutoff in cutoff_micros or [0] * len(quantiles)
        ]
        return [
            self.rows.filter(after_start & ~after_end)
            for after_start, after_end in pairwise(
                [F.lit(True), *after_cutoffs, F.lit(False)]
            )
        ]


def create_parquet_feed(df: DataFrame, feed_dir: str) -> ReplaySource:
    """Create a replay source that writes bronze rows as Parquet files."""
    return ReplaySource(
        df,
        "_ingested_at",
        feed_dir,
        lambda batch_df: batch_df.write.mode("append").parquet(feed_dir),
    )


def create_file_feed(files_df: DataFrame, feed_dir: str, name_col: str) -> ReplaySource:
    """Create a replay source that writes files named by the ``name_col`` column."""
    return ReplaySource(
        files_df,
        "landed_at",
        feed_dir,
        lambda batch_df: write_files_to_folder(batch_df, feed_dir, name_col),
    )


def replay(
    sources: Sequence[ReplaySource],
    start_query: Callable[[], StreamingQuery],
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Deliver the sources in batches. After each, resume the query from its checkpoint and wait for it to finish."""
    for batches in zip(
        *(source.in_arrival_order(num_deliveries) for source in sources)
    ):
        for source, batch_df in zip(sources, batches):
            source.deliver(batch_df)
        start_query().awaitTermination()
