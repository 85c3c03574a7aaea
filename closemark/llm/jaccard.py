"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With shingles
ordered rarest first, two similar sets must share a shingle in their prefixes. Spark joins on those prefix shingles
to find the candidate blocks for each document. A pair of blocks forms a tile, and each document pair belongs to
exactly one tile, where it is filtered and then verified once. A tile returns link counts and a spanning set of
links, so the full list of pairs is never materialized as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.llm import ragged
from closemark.llm.cliques import Cliques, find_cliques
from closemark.llm.corpus import find_duplicate_ids
from closemark.llm.shingles import build_shingle_sets
from closemark.llm.texts import CHUNK_BYTES
from closemark.operators.components import connected_components
from closemark.operators.lookup import Lookup
from closemark.scratch import materialize, releasing_shuffles

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BLOCK_SHINGLES = 262_144

_BLOCK_DOCUMENTS = 1_024
_SUFFIX_PARTS = 4


def jaccard_groups(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    count_links: bool = True,
    block_shingles: int = BLOCK_SHINGLES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per input row.

    A document's shingle set contains its distinct word ``n``-grams, with A-Z lowercased; a text of fewer than ``n``
    words is one shingle. Two rows are linked when their Jaccard similarity is at least ``percent`` percent.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts the other rows that a row
    is linked to, including exact duplicates. ``block_shingles`` and ``chunk_bytes`` only affect task size.

    A null text or one without words has no shingles and no links. Texts are never truncated. A row with a null id
    has no links and a null component. Rows with the same id share a component, and duplicate rows are linked like
    any identical texts. Other columns are ignored, and empty input produces empty output.

    Identical sets are deduplicated before comparison, and a large cluster of highly similar sets is verified as a
    clique with one comparison per set. Less similar sets are compared with their whole group, in tiles of bounded
    size. With ``count_links=False``, the ``n_links`` column is omitted, the components are unchanged, and any set
    linked to the centre of its cluster needs only one comparison.
    """
    if n < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and percent must be from 1 to 100."
        )
    with releasing_shuffles(docs.sparkSession):
        sets = materialize(build_shingle_sets(docs, n, percent, chunk_bytes))
        classes = _build_equivalence_classes(sets, block_shingles)
        cliques = find_cliques(
            classes.rows, sets, percent, block_shingles, stars=not count_links
        )
        assignments = Lookup(_assign_blocks(classes, cliques, block_shingles), ["node"])
        blocked = assignments.attach(sets.select("node", "size", "tokens")).drop(
            "fingerprint", "peers", "first_peer"
        )
        tiles = _meetings(blocked, cliques, percent).attach(blocked)
        tiles = tiles.withColumn("other_block", F.explode("other_blocks"))
        tiles = tiles.withColumns(
            {
                "low": F.least("block", "other_block"),
                "high": F.greatest("block", "other_block"),
            }
        )
        matches = materialize(
            tiles.drop("other_blocks")
            .groupBy("low", "high")
            .applyInArrow(
                lambda tile: _summarize_tile(tile, percent),
                "node long, high_id long, low_id long, links long",
            )
        )

    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    link_counts = assignments.rows.join(degrees, "node", "left").selectExpr(
        "fingerprint", "first_peer", "peers - 1 + coalesce(links, 0) AS n_links"
    )
    rows = Lookup(link_counts.filter("n_links > 0"), ["fingerprint"]).attach(
        sets, "left"
    )
    rows = materialize(rows.select("doc_id", "size", "first_peer", "n_links"))
    edges = matches.select("low_id", "high_id").union(
        rows.select("first_peer", "doc_id")
    )
    roots = connected_components(edges.filter("low_id < high_id")).withColumnRenamed(
        "id", "doc_id"
    )
    groups = (
        Lookup(roots, ["doc_id"])
        .attach(rows, "left")
        .selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
        )
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_groups` component, with all its columns.

    If several rows share that id, one is chosen deterministically by its values. Rows with a null id or no words
    belong to no group and are kept.
    """
    groups = jaccard_groups(docs, n, percent, count_links=False)
    ids_to_drop = Lookup.of_keys(
        groups.filter("doc_id != component_id").selectExpr("doc_id AS id"), ["id"]
    )
    deduped = ids_to_drop.missing(
        docs.select(
            F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id")
        )
    )
    duplicate_ids = find_duplicate_ids(docs.filter("doc_id IS NOT NULL"))
    if duplicate_ids.count:
        canonical = (
            duplicate_ids.matching(deduped)
            .groupBy("id")
            .agg(F.max_by("row", F.to_json("row")).alias("row"))
        )
        deduped = duplicate_ids.missing(deduped).unionByName(canonical)
    return deduped.select("row.*")


def _build_equivalence_classes(sets: DataFrame, block_shingles: int) -> Lookup:
    """Return one row per distinct set that could have a link, weighted to cap both shingles and rows per block."""
    weight = F.greatest(F.size("tokens"), F.lit(block_shingles // _BLOCK_DOCUMENTS))
    classes = sets.filter("fingerprint IS NOT NULL").groupBy(
        "fingerprint", "sketch", "usual", weight.alias("weight")
    )
    aggregates = [
        F.min("node").alias("node"),
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
    ]
    return Lookup(classes.agg(*aggregates), ["fingerprint"], weight=F.sum("weight"))


def _assign_blocks(
    classes: Lookup, cliques: Cliques | None, block_shingles: int
) -> DataFrame:
    """Partition the sets into blocks by min-hash, so that most links fall within a block. Split oversized blocks.

    Each clique gets dedicated blocks. ``peers`` is the row count of a set's clique, or of the set if it has no clique.
    """
    num_buckets = (classes.measured["weight"] or 0) * 2 // block_shingles + 1
    if cliques:
        nodes = cliques.members.attach(classes.rows, "left")
    else:
        nodes = classes.rows.withColumn("clique", F.lit(None).cast("long"))
    nodes = nodes.withColumn(
        "home",
        F.expr(f"coalesce(-1 - clique, pmod(xxhash64(sketch[0]), {num_buckets}))"),
    )
    totals = nodes.groupBy("home").agg(
        F.ceil(F.sum("weight") / block_shingles).alias("parts"),
        F.sum("copies").alias("rows"),
        F.min("first_id").alias("first_row"),
    )
    return (
        Lookup(totals.filter("parts > 1 OR home < 0"), ["home"])
        .attach(nodes, "left")
        .selectExpr(
            *("node", "fingerprint", "first_id", "copies", "clique"),
            "xxhash64(home, pmod(xxhash64(node), coalesce(parts, 1))) AS block",
            "if(home < 0, rows, copies) AS peers",
            "if(home < 0, first_row, first_id) AS first_peer",
        )
    )


def _meetings(blocked: DataFrame, cliques: Cliques | None, percent: int) -> Lookup:
    """Find each set's candidate blocks: those that share a prefix shingle and pass the size and position filters.

    The number of shingles from the first shared one onward bounds the overlap of two sets, and therefore the other
    set's size; ``reach`` is that size bound. The join is against one summary row per shingle and block. The clique
    that owns a shingle (``ruling``) uses a separate join key, which only matches blocks outside that clique.
    """
    prefix = f"posexplode(slice(tokens, 1, size(tokens) - (size * {percent} + 99) div 100 + 1)) AS (at, token)"
    entries = blocked.selectExpr(
        "node", "block", "clique", "size", "size(tokens) AS shared", "tokens"
    )
    entries = entries.selectExpr("node", "block", "clique", "size", "shared", prefix)
    entries = (
        cliques.cores.attach(entries, "left")
        if cliques
        else entries.withColumn("ruling", F.lit(None))
    )
    entries = entries.selectExpr(
        *("token", "node", "block", "clique", "size"),
        f"(shared - at) * {100 + percent}L div {percent} - size AS reach",
        "(clique = ruling) IS TRUE AS rules",
    )
    summaries = entries.groupBy(
        "token",
        "rules",
        F.expr("block AS other_block"),
        F.expr("clique AS other_clique"),
    ).agg(
        F.min("size").alias("min_size"),
        F.max("reach").alias("max_reach"),
        (F.count("*") > 1).alias("several"),
    )
    if cliques:
        summaries = summaries.withColumn(
            "rules", F.expr("explode(array_distinct(array(false, NOT rules)))")
        )
    candidates = entries.join(summaries.hint("merge"), ["token", "rules"]).filter(
        "min_size <= reach AND size <= max_reach AND (several OR block != other_block)"
        " AND (clique = other_clique) IS NOT TRUE"
    )
    return Lookup(
        candidates.groupBy("node").agg(
            F.collect_set("other_block").alias("other_blocks")
        ),
        ["node"],
    )


def _summarize_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return the number of linked rows and the smallest connected id for each set with a link in this tile."""
    tile = tile.sort_by([("size", "ascending"), ("node", "ascending")])
    ids = tile["first_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = ids.copy()
    degrees = np.zeros(len(tile), np.int64)
    for probe, matches in find_similar_pairs(tile, percent):
        degrees[probe] += copies[matches].sum()
        degrees[matches] += copies[probe]
        merged_roots = np.append(roots[matches], roots[probe])
        roots[np.isin(roots, merged_roots[merged_roots != merged_roots.min()])] = (
            merged_roots.min()
        )
    return pa.table(
        {"node": tile["node"], "high_id": ids, "low_id": roots, "links": degrees}
    ).filter(degrees > 0)


def find_similar_pairs(
    tile: pa.Table, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row index, indices of similar earlier rows in the other block). ``tile`` must be sorted by size."""
    num_rows = len(tile)
    sizes = tile["size"].to_numpy()
    tokens, offsets = ragged.from_lists(tile["tokens"])
    vocab, tokens = np.unique(tokens, return_inverse=True)
    starts = offsets[:-1]
    ends = offsets[1:]
    parents = ragged.parent_indices(np.diff(offsets))
    row_token_keys = parents * len(vocab) + tokens
    side, other_side = (
        tile[name].to_numpy() == tile["low"].to_numpy()
        for name in ("block", "other_block")
    )

    # A set is only probed by sets at least as large, so its index prefix can be shorter than its probe prefix.
    min_size = -(-percent * sizes // 100)
    probe_ends = ends - min_size + 1
    index_ends = ends + (-2 * percent * sizes) // (100 + percent) + 1
    postings = ragged.concat_ranges(starts, np.maximum(index_ends - starts, 0))
    index = (2 * tokens[postings] + side[parents[postings]]) * num_rows + parents[
        postings
    ]
    postings = postings[np.argsort(index)]
    index = np.sort(index)
    in_probe = np.zeros(len(vocab), bool)
    last_hit = np.zeros(num_rows, np.int64)

    for probe, first_candidate in enumerate(np.searchsorted(sizes, min_size)):
        # Prefix and length filters: read the postings of each prefix shingle, skipping sets that are too small.
        keys = (
            2 * tokens[starts[probe] : probe_ends[probe]] + other_side[probe]
        ) * num_rows
        posting_starts = np.searchsorted(index, keys + first_candidate)
        posting_counts = np.searchsorted(index, keys + probe) - posting_starts
        if not posting_counts.any():
            continue
        hits = postings[ragged.concat_ranges(posting_starts, posting_counts)]
        overlap = np.bincount(parents[hits])
        candidates = np.flatnonzero(overlap)
        last_hit[candidates] = 0
        np.maximum.at(last_hit, parents[hits], hits)
        cand_pos = last_hit[candidates] + 1
        probe_pos = (
            np.searchsorted(row_token_keys, probe * len(vocab) + tokens[cand_pos - 1])
            + 1
        )
        required = (
            -(-percent * (sizes[probe] + sizes[candidates]) // (100 + percent))
            - overlap[candidates]
        )
        pairs = np.array([candidates, required, probe_pos, cand_pos])

        # Positional filter: both sets need enough shingles after their last prefix match.
        pairs = pairs[
            :,
            np.minimum(ends[probe] - probe_pos, ends[candidates] - cand_pos)
            >= required,
        ]
        candidates, required, probe_pos, cand_pos = pairs

        # Suffix filter: split both suffixes at the same pivots; the shorter side bounds each segment's overlap.
        pivots = (
            probe_ends[probe]
            + (min_size[probe] - 1) * np.arange(1, _SUFFIX_PARTS) // _SUFFIX_PARTS
            - 1
        )
        probe_splits = np.broadcast_arrays(probe_pos, *(pivots + 1), ends[probe])
        cand_splits = np.searchsorted(
            row_token_keys, candidates * len(vocab) + tokens[pivots, None], side="right"
        )
        bounds = np.minimum(
            np.diff(probe_splits, axis=0),
            np.diff([cand_pos, *cand_splits, ends[candidates]], axis=0),
        )
        candidates, required, _, cand_pos = pairs[:, bounds.sum(axis=0) >= required]

        probe_tokens = tokens[starts[probe] : ends[probe]]
        lengths = ends[candidates] - cand_pos
        in_probe[probe_tokens] = True
        suffix_overlap = ragged.segment_sums(
            in_probe[tokens[ragged.concat_ranges(cand_pos, lengths)]],
            ragged.lengths_to_offsets(lengths),
        )
        in_probe[probe_tokens] = False
        if (suffix_overlap >= required).any():
            yield probe, candidates[suffix_overlap >= required]
