"""Linear algebra on a ``vector`` column of equal-length arrays, using Arrow batches.

Scales to any number of vectors, but the dimension must be modest: partial results of that size, or of
its square, are held in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def dot(direction: np.ndarray) -> Column:
    """Compute each vector's dot product with ``direction``."""

    @F.arrow_udf("double")
    def project(vectors: pa.Array) -> pa.Array:
        return pa.array(as_matrix(vectors) @ direction)

    return project("vector")


def vector_sum(df: DataFrame) -> np.ndarray:
    """Return the element-wise sum of all vectors, or an empty array if there are none."""
    totals = df.select(F.posexplode("vector")).groupBy("pos").sum("col").collect()
    return np.array([total for _, total in sorted(totals)])


def gram_matrix(df: DataFrame) -> np.ndarray:
    """Sum the outer product of each vector with itself, pre-aggregating within each partition."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (as_matrix(batch["vector"]) for batch in batches if batch.num_rows)
        gram = sum(matrix.T @ matrix for matrix in matrices)
        if isinstance(gram, np.ndarray):
            yield pa.record_batch(
                {"line": np.arange(len(gram)), "vector": as_vectors(gram)}
            )

    partials_df = df.select("vector").mapInArrow(
        compute_partial_gram, "line bigint, vector array<double>"
    )
    entries = (
        partials_df.select("line", F.posexplode("vector"))
        .groupBy("line", "pos")
        .sum("col")
        .toArrow()
    )
    row_indices, col_indices, totals = (column.to_numpy() for column in entries.columns)
    dimension = int(row_indices.max(initial=-1)) + 1
    gram = np.zeros((dimension, dimension))
    gram[row_indices, col_indices] = totals
    return gram
