"""Find clusters of near-duplicates that are provably cliques and so need no pairwise comparison.

Take any set of shingles as a core. Two sets that contain ``a`` and ``b`` of its ``c`` shingles share at least
``a + b - c``. The overlap required for a link is a fixed fraction of the sum of their sizes, so the test splits into
an independent bound for each set: all sets that meet their bound link with each other. The choice of core only
affects how many qualify.

When link counts are not needed, a star works as well as a clique: sets that link with the same centre are connected
through it, whether or not they link with each other. This covers much less similar near-duplicates.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.operators.lookup import Lookup


class Cliques(NamedTuple):
    """Lookups from each member ``node`` to its ``clique``, and each core ``token`` to its owning clique, ``ruling``."""

    members: Lookup
    cores: Lookup


def find_cliques(
    classes: DataFrame, sets: DataFrame, percent: int, min_weight: int, stars: bool
) -> Cliques | None:
    """Find cliques in buckets of distinct sets that share a min-hash and whose total weight exceeds ``min_weight``.

    The most typical set in a bucket (highest ``usual``) is its core. Return None if no bucket is large enough.
    With ``stars``, the members of a clique are only guaranteed to be connected.
    """
    min_hashes = classes.select(
        "node", "weight", "usual", F.explode("sketch").alias("min_hash")
    )
    buckets = min_hashes.groupBy("min_hash").agg(
        F.sum("weight").alias("crowd"),
        F.max(F.struct("usual", "node")).node.alias("clique"),
    )
    buckets = Lookup(buckets.filter(F.col("crowd") > min_weight), ["min_hash"])
    if not buckets.count:
        return None

    largest_clique = F.max(F.struct("crowd", "clique")).clique
    centres = Lookup(
        buckets.rows.groupBy("clique").agg(F.max("crowd").alias("crowd")), ["clique"]
    )
    cores = Lookup(
        centres.attach(
            sets.selectExpr("node AS clique", "size AS full_size", "tokens AS core")
        ),
        ["clique"],
    )
    candidates = Lookup(
        buckets.attach(min_hashes).groupBy("node").agg(largest_clique.alias("clique")),
        ["node"],
    )
    overlap = "size(array_intersect(tokens, core))"
    links_with_centre = f"node = clique OR {100 + percent}L * {overlap} >= {percent} * (size + full_size)"
    meets_clique_bound = (
        f"{100 + percent}L * (2 * {overlap} - size(core)) >= {2 * percent} * size"
    )
    members = cores.attach(candidates.attach(sets.select("node", "size", "tokens")))
    members = members.filter(links_with_centre if stars else meets_clique_bound)
    core_tokens = cores.rows.select("crowd", "clique", F.explode("core").alias("token"))
    return Cliques(
        Lookup(members.select("node", "clique"), ["node"]),
        Lookup(
            core_tokens.groupBy("token").agg(largest_clique.alias("ruling")), ["token"]
        ),
    )
