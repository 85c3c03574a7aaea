"""Helpers for document DataFrames, which have an integer ``doc_id``, a ``text`` and any other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closemark.operators.lookup import Lookup

MAX_DOC_ID = 2**63 - 1

# Per-row overhead added to the text size, so that large numbers of empty texts are also spread across tasks.
_ROW_BYTES = 64


def estimate_partition_count(docs: DataFrame, partition_bytes: int) -> int:
    """Estimate how many partitions of ``partition_bytes`` the texts need, with a minimum of one."""
    row_bytes = (
        F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long")
        + _ROW_BYTES
    )
    return (docs.agg(F.sum(row_bytes)).first()[0] or 0) // partition_bytes + 1


def find_duplicate_ids(docs: DataFrame) -> Lookup:
    """Return each ``id`` that occurs in more than one row (usually none), without reading the text column."""
    ids = docs.select(_doc_id_or_sentinel().alias("id"))
    return Lookup(
        ids.groupBy("id").agg((F.count("*") > 1).alias("shared")).filter("shared"),
        ["id"],
    )


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Nest each document in a ``row`` struct to avoid column name collisions, and add a non-null composite key.

    ``id`` is the ``doc_id``, or ``MAX_DOC_ID`` if that is null. ``variant`` distinguishes different texts with the
    same id, and is 0 when the id is unique.
    """
    rows = docs.select(F.struct("*").alias("row"), _doc_id_or_sentinel().alias("id"))
    duplicate_ids = find_duplicate_ids(docs)
    flagged = (
        duplicate_ids.attach(rows, "left")
        if duplicate_ids.count
        else rows.withColumn("shared", F.lit(False))
    )
    return flagged.select(
        "row",
        "id",
        F.when(F.col("shared"), F.xxhash64("row.text")).otherwise(0).alias("variant"),
    )


def unwrap_documents(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``columns``, replacing any existing columns with the same names."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def _doc_id_or_sentinel() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
