import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from closemark.llm import jaccard, queries
from closemark.llm.jaccard import (
    drop_near_duplicates,
    jaccard_groups,
    find_similar_pairs,
)
from closemark.llm.parcels import MAX_FAN_OUT
from tests.helpers import assert_same_rows, settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    frame,
    brute_force_duplicate_groups,
    generate_prose,
    with_clashing_columns,
    split_words,
)


def test_sample_corpus_groups_match_brute_force(spark, data_dir, documents):
    assert_same_rows(
        queries.near_duplicate_groups(spark, data_dir),
        brute_force_duplicate_groups(documents),
    )


@examples(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.frozensets(st.integers(0, 11), min_size=1),
            st.integers(0, 2),
            st.booleans(),
        ),
        min_size=1,
    ),
    st.sampled_from([30, 50, 75, 100]),
    st.booleans(),
)
def test_tile_filters_return_each_similar_pair_exactly_once(
    sets, threshold_pct, cross_block
):
    sets = [
        (len(shared) + num_unique, shared, int(side and cross_block))
        for shared, num_unique, side in sets
    ]
    sets = sorted(
        (row for row in sets if 100 * len(row[1]) >= threshold_pct * row[0]),
        key=lambda row: row[0],
    )
    rows = [
        {
            "size": size,
            "tokens": sorted(shared),
            "block": block,
            "other_block": block ^ cross_block,
            "low": 0,
        }
        for size, shared, block in sets
    ]
    similar_pairs = (
        find_similar_pairs(pa.Table.from_pylist(rows), threshold_pct) if rows else []
    )
    assert sorted(
        (match, probe) for probe, matches in similar_pairs for match in matches
    ) == [
        (left, right)
        for (left, (left_size, a, left_block)), (
            right,
            (right_size, b, right_block),
        ) in combinations(enumerate(sets), 2)
        if 100 * len(a & b) >= threshold_pct * (left_size + right_size - len(a & b))
        and (left_block != right_block) == cross_block
    ]


def test_large_groups_span_blocks_and_chunks_with_limited_fan_out(spark, as_if_huge):
    base = generate_prose(1, 80)
    footer = generate_prose(2, 60)
    long_text = generate_prose(3, 20_000)
    texts = [
        *(apply_random_edits(base, seed, seed % 5) for seed in range(70)),
        *(f"{generate_prose(seed, seed % 25)} {footer}" for seed in range(100, 140)),
        *[base.upper()] * 40,
        *[
            long_text,
            apply_random_edits(long_text, 0, 300),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ],
    ]
    rows = list(zip(random.Random(0).sample(range(-1_000, 1_000), len(texts)), texts))
    with settings(spark, {MAX_FAN_OUT.key: "2"}):
        result = jaccard_groups(
            frame(spark, rows).repartition(3), block_shingles=1_024, chunk_bytes=10_000
        )
    assert_same_rows(result, brute_force_duplicate_groups(rows))


def test_counts_links_in_large_clique_without_pairwise_comparison(spark, monkeypatch):
    find_candidates = jaccard._meetings
    candidates = []
    monkeypatch.setattr(
        jaccard,
        "_meetings",
        lambda *args: candidates.append(find_candidates(*args)) or candidates[0],
    )
    words = split_words(generate_prose(1, 200))
    rows = [
        (n, " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]]))
        for n in range(3_000)
    ]
    result = jaccard_groups(frame(spark, rows), block_shingles=10_000)
    assert_same_rows(result, [(n, 196, 0, 2_999) for n in range(3_000)])
    assert candidates[0].count == 0


def test_finds_all_links_among_similar_cliques_and_their_variants(spark):
    original = generate_prose(1, 120)
    extended = f"{original} {generate_prose(2, 25)}"
    rows = list(
        enumerate(
            apply_random_edits(base, seed, 1 + seed % 4)
            for base in (original, extended)
            for seed in range(80)
        )
    )
    assert_same_rows(
        jaccard_groups(frame(spark, rows), block_shingles=2_000),
        brute_force_duplicate_groups(rows),
    )


def test_groups_variants_of_one_text_without_pairwise_comparison(spark, monkeypatch):
    find_candidates = jaccard._meetings
    candidates = []
    monkeypatch.setattr(
        jaccard,
        "_meetings",
        lambda *args: candidates.append(find_candidates(*args)) or candidates[0],
    )
    words = split_words(generate_prose(1, 200))
    rng = random.Random(0)
    edits = [set(), *(set(rng.sample(range(200), 5)) for _ in range(2_999))]
    texts = [
        " ".join(f"new{n}" if i in positions else word for i, word in enumerate(words))
        for n, positions in enumerate(edits)
    ]
    result = jaccard_groups(
        frame(spark, enumerate(texts)), count_links=False, block_shingles=10_000
    )
    assert_same_rows(result, [(n, 196, 0) for n in range(3_000)])
    assert candidates[0].count == 0


def test_connected_components_match_brute_force_for_stars_outliers_and_chains(
    spark, either_scale
):
    text_a = generate_prose(1, 120)
    text_b = generate_prose(2, 120)
    texts = [
        apply_random_edits(base, seed, seed % 9)
        for base in (text_a, text_b, f"{text_a} {generate_prose(3, 60)}")
        for seed in range(60)
    ]
    for seed in range(20):
        texts.append(apply_random_edits(texts[-1], seed, 2))
    rows = list(zip(random.Random(0).sample(range(1_000), len(texts)), texts))
    result = jaccard_groups(frame(spark, rows), count_links=False, block_shingles=2_000)
    assert_same_rows(
        result, [group[:3] for group in brute_force_duplicate_groups(rows)]
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    rows = [
        (5, "a b c"),
        (4, "a b c d"),
        (3, "b c d"),
        (2, "c d e"),
        (None, "a b c"),
        (9, "x y"),
        (9, "x y"),
    ]
    expected = [
        (5, 3, 3, 1),
        (4, 4, 3, 2),
        (3, 3, 3, 1),
        (2, 3, 2, 0),
        (None, 3, None, 0),
        (9, 2, 9, 1),
        (9, 2, 9, 1),
    ]
    assert_same_rows(jaccard_groups(frame(spark, rows), n=1), expected)


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_prose(1, 100)
    expected = [
        (1, apply_random_edits(text, 0, 1)),
        (3, "other"),
        (None, text),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    docs = with_clashing_columns(
        frame(spark, [*expected, (2, text), (2, text), (3, "other")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_rejects_bucket_count_that_overflows_token_ids(spark):
    docs = spark.range(20).selectExpr("id AS doc_id", "repeat('a ', 500000) AS text")
    with pytest.raises(ValueError, match="chunk_bytes"):
        jaccard_groups(docs, chunk_bytes=1)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_groups(frame(spark, [])).collect() == []
