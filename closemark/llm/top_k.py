"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2003). Each dimension is a sorted list,
scanned in descending order of contribution to a query's score. The scanned entries give a lower and an upper bound
on each candidate's score. A query terminates once only k candidates can still reach its k-th best lower bound.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closemark.llm import ragged
from closemark.operators.ranking import top_n_per_group

BLOCK_ROWS = 8_192

_QUERY_BATCH_SIZE = 64
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null for a null vector or any null or non-finite component."""
    components = vector.cast("array<double>")
    is_valid = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(is_valid, F.transform(components, lambda x: F.floor(scale * x)))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find the top ``k`` candidates for each query, excluding self-matches.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are ignored. Both are
    hash-partitioned into blocks of about ``block_rows`` rows. Each query block searches each candidate block, and
    Spark merges the per-block results. Nothing is broadcast.

    Ties go to the smaller id. Rows with a null id, vector or component are dropped, and rows are deduplicated by id,
    keeping the greatest vector. Short and empty vectors are zero-padded. Scores are clamped to the int64 range.
    If there are fewer than ``k`` candidates, all are returned; if there are none, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    n_query_blocks, n_candidate_blocks = (
        df.count() // block_rows + 1 for df in (queries, candidates)
    )
    query_blocks = _replicate_across_blocks(
        queries, "query_block", n_query_blocks, "candidate_block", n_candidate_blocks
    )
    candidate_blocks = _replicate_across_blocks(
        candidates, "candidate_block", n_candidate_blocks, "query_block", n_query_blocks
    )
    block_keys = ("query_block", "candidate_block")
    block_top_k = (
        query_blocks.groupBy(*block_keys)
        .cogroup(candidate_blocks.groupBy(*block_keys))
        .applyInArrow(
            lambda left, right: _search_block(left, right, k),
            "query_id long, vec_id long, score long",
        )
    )
    ranked = top_n_per_group(
        block_top_k, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """One descending list per column of ``values``, with bounds on each value at the current scan depth."""

    def __init__(self, values: np.ndarray):
        self._rows = np.argsort(-values, axis=0)
        self._entries = np.take_along_axis(values, self._rows, axis=0)
        self._seen = np.zeros(values.shape, bool)
        self.depth = 0
        self.low, self.high = (
            np.tile(self._entries[end], (len(values), 1)) for end in (-1, 0)
        )

    @property
    def exhausted(self) -> bool:
        return self.depth == len(self._entries)

    def read_on(self) -> None:
        """Scan the next slice of every list and update the bounds. Slices grow at first, then shrink near the end."""
        n_rows = len(self._entries)
        scan_slice = slice(
            self.depth,
            self.depth
            + min(7 * self.depth + n_rows // 64, (n_rows - self.depth) * 2 // 3)
            + 1,
        )
        np.put_along_axis(self._seen, self._rows[scan_slice], True, axis=0)
        np.put_along_axis(
            self.low, self._rows[scan_slice], self._entries[scan_slice], axis=0
        )
        self.high = np.where(self._seen, self.low, self._entries[scan_slice.stop - 1])
        self.depth = scan_slice.stop


def select_top_candidates(
    weights: np.ndarray, lists: SortedLists, excluded: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index of non-negative ``weights`` with its top ``k`` candidate indices, skipping its ``excluded`` one."""
    batches = np.array_split(
        np.arange(len(weights)), len(weights) // _QUERY_BATCH_SIZE + 1
    )
    pending = [(queries, np.arange(len(lists.low))) for queries in batches]
    while pending:
        lists.read_on()
        active, pending = pending, []
        for queries, candidates in active:
            lower, upper = (
                _compute_scores(weights[queries], bounds[candidates])
                for bounds in (lists.low, lists.high)
            )
            allowed = candidates != excluded[queries, None]
            lower[~allowed] = -np.inf
            kth = max(len(candidates) - k, 0)
            viable = allowed & (upper >= np.partition(lower, kth, axis=1)[:, kth, None])
            done = (viable.sum(axis=1) <= k) | lists.exhausted
            for query, mask, scores in zip(queries[done], viable[done], lower[done]):
                yield query, candidates[mask][
                    np.argsort(-scores[mask], kind="stable")[:k]
                ]
            if not done.all():
                pending.append((queries[~done], candidates[viable[~done].any(axis=0)]))


def _replicate_across_blocks(
    df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> DataFrame:
    valid_vectors = df.selectExpr(
        "bigint(vec_id) AS id", "cast(vector AS array<bigint>) AS vector"
    ).filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return (
        valid_vectors.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn(block_col, F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
        .withColumn(replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))))
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = []
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("id")
        query_ids = queries["id"].to_numpy()
        candidate_ids = candidates["id"].to_numpy()
        query_vectors, vectors = _to_exact_matrices(
            queries["vector"], candidates["vector"]
        )
        # A negative weight needs an ascending scan, which is a descending scan of the negated dimension.
        weights = np.maximum(np.hstack([query_vectors, -query_vectors]), 0)
        lists = SortedLists(np.hstack([vectors, -vectors]))
        self_indices = np.where(
            np.isin(query_ids, candidate_ids),
            np.searchsorted(candidate_ids, query_ids),
            -1,
        )
        for query, top_indices in select_top_candidates(
            weights, lists, self_indices, k
        ):
            scores = _compute_scores(query_vectors[query], vectors[top_indices])
            results += [
                (query_ids[query], vec_id, int(score))
                for vec_id, score in zip(candidate_ids[top_indices], scores)
            ]
    return pa.table(
        list(np.array(results, np.int64).reshape(-1, 3).T),
        ["query_id", "vec_id", "score"],
    )


def _to_exact_matrices(
    queries: pa.ChunkedArray, candidates: pa.ChunkedArray
) -> list[np.ndarray]:
    """Convert both sets of vectors to matrices of the fastest dtype that represents every possible score exactly."""
    values, offsets = ragged.from_lists(
        pa.chunked_array([*queries.chunks, *candidates.chunks])
    )
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[ragged.parent_indices(lengths), ragged.concat_ranges(0, lengths)] = values
    abs_queries, abs_candidates = np.split(np.abs(matrix.astype(float)), [len(queries)])
    score_bound = (abs_queries.sum(axis=1).max() + 1) * (abs_candidates.max() + 1)
    exact_dtype = (
        np.float32
        if score_bound < 2**23
        else np.float64 if score_bound < 2**52 else object
    )
    return np.split(matrix.astype(exact_dtype), [len(queries)])


def _compute_scores(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    scores = weights @ values.T
    return (
        scores.clip(_INT64_INFO.min, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    )
