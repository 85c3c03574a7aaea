"""Incrementally maintained token totals by source, language and tokenizer version.

The totals are additive, so each change is a signed row: +1 for an insert and -1 for a delete.
A batch scans only its own changes and the current totals, regardless of the size of the corpus or its history.
"""

import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closemark.llm import ragged
from closemark.llm.texts import map_texts
from closemark.llm.tokenizing import TOKENIZING_CHUNK_BYTES, Tokenizer, count_token_ids
from closemark.session import create_local_df
from closemark.sources.folders import Folder

KEYS = ("source", "lang", "tokenizer_version")

_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_docs long, n_tokens long, n_bytes long"
_ATTEMPT_NAME_PATTERN = re.compile(r"totals-(?P<number>\d+)-batch-(?P<batch>\d+)")


def count_tokens(docs: DataFrame, tokenizers: Mapping[str, Tokenizer]) -> DataFrame:
    """Count tokens per document and tokenizer version.

    Returns ``doc_id``, ``source``, ``lang``, ``n_bytes``, ``tokenizer_version`` and ``n_tokens``.

    Texts are read once for all ``tokenizers`` and are never truncated. A null text is treated as empty. Duplicate
    rows are counted separately. Other columns are ignored, and empty input produces empty output.
    """

    def count_chunk_tokens(texts: pa.Array) -> pa.Array:
        counts = count_token_ids(texts, tokenizers.values())
        return ragged.to_lists(
            counts.ravel(), np.arange(len(texts) + 1) * len(tokenizers)
        )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counts = map_texts(
        count_chunk_tokens, "array<long>", text, limit=TOKENIZING_CHUNK_BYTES
    )
    return docs.select(
        "doc_id",
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.explode(F.map_from_arrays(F.lit(list(tokenizers)), counts)).alias(
            "tokenizer_version", "n_tokens"
        ),
    )


def as_inserts(counts: DataFrame) -> DataFrame:
    return counts.withColumn("sign", F.lit(1))


def as_deletes(counts: DataFrame) -> DataFrame:
    """Mark ``counts`` as deletes. The rows must match those originally inserted."""
    return counts.withColumn("sign", F.lit(-1))


def revised(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Express an update as deletes of old counts and inserts of new ones. Source and language may also change."""
    return as_deletes(old_counts).unionByName(
        as_inserts(new_counts), allowMissingColumns=True
    )


class TokenTotals:
    """Running token totals stored in a folder. Concurrent writers are not supported.

    Batches have ids like streaming micro-batches, so :meth:`commit` can be passed to ``foreachBatch``.
    Sums are commutative, so batches may arrive out of order and are still applied exactly once. Each attempt
    writes the new totals to its own folder, which is committed once Spark writes the ``_SUCCESS`` marker. These
    markers serve as the commit log. A batch that fails midway leaves the totals unchanged and can be retried.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def commit(self, changes: DataFrame, batch_id: int) -> bool:
        """Apply a batch of signed changes. Return ``False`` without writing if ``batch_id`` is already committed.

        Null keys are grouped like any other value, and null counts are treated as 0. Groups whose totals are all
        zero are dropped. Changes are not validated against earlier batches, so deleting a row that was never
        inserted can leave a negative total.
        """
        if batch_id < 0:
            raise ValueError("Batches are numbered from 0.")
        attempts = self._attempts()
        if any(
            int(attempt["batch"]) == batch_id and self._is_complete(attempt)
            for attempt in attempts
        ):
            return False
        sign = F.col("sign").cast("long")
        metrics = {
            "n_docs": sign,
            "n_tokens": sign * F.col("n_tokens"),
            "n_bytes": sign * F.col("n_bytes"),
        }
        deltas = changes.select(
            *KEYS,
            *(
                F.coalesce(metric, F.lit(0)).alias(name)
                for name, metric in metrics.items()
            ),
        )
        totals = (
            self._after(attempts)
            .unionByName(deltas)
            .groupBy(*KEYS)
            .agg(*(F.sum(n).alias(n) for n in metrics))
        )
        attempt_number = int(attempts[0]["number"]) + 1 if attempts else 0
        writer = totals.filter("n_docs != 0 OR n_tokens != 0 OR n_bytes != 0").write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(f"{self.folder}/totals-{attempt_number:019d}-batch-{batch_id}")
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_tokens`` and ``n_bytes`` per source, language and tokenizer version (initially empty)."""
        return self._after(self._attempts())

    def _attempts(self) -> list[re.Match]:
        """Return the parsed folder names of all write attempts, including incomplete ones, newest first."""
        return list(
            filter(
                None,
                map(
                    _ATTEMPT_NAME_PATTERN.fullmatch,
                    reversed(Folder(self.spark, self.folder).entries()),
                ),
            )
        )

    def _is_complete(self, attempt: re.Match) -> bool:
        return Folder(self.spark, f"{self.folder}/{attempt[0]}").holds("_SUCCESS")

    def _after(self, attempts: list[re.Match]) -> DataFrame:
        if latest := next(filter(self._is_complete, attempts), None):
            return self.spark.read.schema(_TOTALS_SCHEMA).parquet(
                f"{self.folder}/{latest[0]}"
            )
        return create_local_df(self.spark, [], _TOTALS_SCHEMA)
