"""Tests for as-of joins, lookups and merges, checked against brute-force results."""

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closemark.operators.asof import asof_join
from closemark.operators.lookup import Lookup
from closemark.operators.merge import compare_rows, select_upsert_rows, upsert
from closemark.operators.skew import find_hot_keys
from closemark.session import BROADCAST_LIMIT_BYTES
from tests.builders import frame
from tests.helpers import assert_same_rows, get_executed_plan, settings

NO_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}

nullable_small_ints = st.one_of(st.none(), st.integers(0, 6))
timelines = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "", None]), nullable_small_ints, nullable_small_ints
    ),
    max_size=25,
)


def make_skewed_df(spark):
    return spark.range(0, 60_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "sha1(string(id)) AS load"
    )


@hypothesis_settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(left=timelines, right=timelines)
def test_asof_join_matches_brute_force(spark, left, right):
    def find_match(key, as_of):
        candidates = [
            row[1:]
            for row in right
            if None not in (key, as_of, row[1]) and row[0] == key and row[1] <= as_of
        ]
        return max(
            candidates,
            key=lambda row: (row[0], -1 if row[1] is None else row[1]),
            default=(None, None),
        )

    joined_df = asof_join(
        frame(spark, "key string, asked int, own int", left),
        frame(spark, "key string, offered int, value int", right),
        by=["key"],
        left_on="asked",
        right_on="offered",
        precedence=["value"],
    )
    assert_same_rows(joined_df, [(*row, *find_match(*row[:2])) for row in left])


@pytest.mark.parametrize("days", [1, 255, 256, 20_000])
def test_asof_join_finds_every_entry_in_long_history(spark, days):
    right_df = spark.range(days).selectExpr(
        "0 AS key", "2 * id AS offered", "string(id) AS label"
    )
    left_df = spark.range(-1, 2 * days).selectExpr("0 AS key", "id AS asked")
    joined_df = asof_join(left_df, right_df, ["key"], "asked", "offered")
    assert (
        joined_df.where(
            "offered = asked - asked % 2 AND label = string(asked DIV 2)"
        ).count()
        == 2 * days
    )
    assert_same_rows(joined_df.where("offered IS NULL"), [(0, -1, None, None)])


def test_lookup_size_estimate_includes_array_columns(spark):
    string_lookup = Lookup(
        spark.range(1).selectExpr("id AS key", "array(repeat('x', 5000)) AS texts"),
        ["key"],
    )
    int_lookup = Lookup(
        spark.range(1).selectExpr("id AS key", "sequence(1, 1000) AS numbers"), ["key"]
    )
    with settings(spark, {BROADCAST_LIMIT_BYTES.key: "4000"}):
        for lookup in (string_lookup, int_lookup):
            assert "BroadcastHashJoin" not in get_executed_plan(
                lookup.attach(spark.range(3).toDF("key"))
            )


def test_asof_join_splits_hot_key_on_single_date(spark, as_if_huge):
    with settings(spark, TINY_PARTITIONS_CONF):
        right_df = spark.range(1000).selectExpr("id AS key", "1 AS offered")
        left_df = make_skewed_df(spark).withColumn("asked", F.expr("int(key % 5)"))
        assert "skew=true" in get_executed_plan(
            asof_join(left_df, right_df, ["key"], "asked", "offered")
        )


@pytest.mark.parametrize(
    "switches", [{}, NO_SKEW_JOIN_CONF], ids=["adaptive", "salted"]
)
def test_lookup_matches_null_keys(spark, either_scale, switches):
    facts = [*[(None, 1)] * 20, ("a", 2), ("b", 3), ("", 4)]
    with settings(spark, switches):
        facts_df = frame(spark, "key string, fact int", facts)
        lookup = Lookup(
            frame(
                spark, "key string, label string", [(None, "n"), ("a", "x"), ("c", "y")]
            ),
            ["key"],
        )
        matched_rows = [*[(None, 1, "n")] * 20, ("a", 2, "x")]
        assert_same_rows(lookup.attach(facts_df), matched_rows)
        assert_same_rows(
            lookup.attach(facts_df, "left"),
            [*matched_rows, ("b", 3, None), ("", 4, None)],
        )
        assert_same_rows(lookup.matching(facts_df), facts[:-2])
        assert_same_rows(lookup.missing(facts_df), facts[-2:])


def test_small_lookup_is_broadcast(spark):
    plan = get_executed_plan(
        Lookup(spark.range(1000).toDF("key"), ["key"]).attach(make_skewed_df(spark))
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "switches",
    [TINY_PARTITIONS_CONF, NO_SKEW_JOIN_CONF | TINY_PARTITIONS_CONF],
    ids=["adaptive", "salted"],
)
def test_large_lookup_uses_sort_merge_join_and_splits_hot_key(
    spark, as_if_huge, switches
):
    with settings(spark, switches):
        joined_df = Lookup.of_keys(make_skewed_df(spark), ["key"]).attach(
            make_skewed_df(spark)
        )
        joined_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
        assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert len(joined_pdf) == 60_000
    assert joined_pdf.task[joined_pdf.key == 0].value_counts().max() < 0.12 * len(
        joined_pdf
    )


def test_stream_join_with_large_lookup_salts_all_keys(spark, as_if_huge, tmp_path):
    skewed_df, batches = make_skewed_df(spark), []
    skewed_df.write.parquet(str(tmp_path / "feed"))
    stream_df = spark.readStream.schema(skewed_df.schema).parquet(
        str(tmp_path / "feed")
    )
    joined_df = (
        Lookup.of_keys(skewed_df, ["key"])
        .attach(stream_df)
        .withColumn("task", F.spark_partition_id())
    )
    with settings(spark, NO_SKEW_JOIN_CONF | TINY_PARTITIONS_CONF):
        writer = joined_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(batch_df.toPandas())
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "progress")
        ).awaitTermination()
    (batch_pdf,) = batches
    assert len(batch_pdf) == 60_000
    assert batch_pdf.task[batch_pdf.key == 0].value_counts().max() < 0.12 * len(
        batch_pdf
    )


def test_only_keys_above_skew_threshold_are_hot(spark, as_if_huge):
    df = make_skewed_df(spark)
    assert_same_rows(
        df.where(find_hot_keys(df, ["key"]).matches).select("key").distinct(), [(0,)]
    )
    assert find_hot_keys(df.where("key > 0"), ["key"]) is None
    assert find_hot_keys(df.where("key < 0"), ["key"]) is None


def test_sampling_detects_hot_key_among_unique_keys(spark):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, NULL, id) AS key")
    assert_same_rows(df.where(find_hot_keys(df, ["key"]).matches).distinct(), [(None,)])


def test_upsert_replaces_all_matching_rows_and_is_idempotent(spark):
    target_df = frame(
        spark, "key string, value int", [(None, 1), (None, 2), ("", 3), ("", 3)]
    )
    source_df = frame(spark, "key string, value int", [(None, None), ("new", 5)])
    merged_df = upsert(target_df, source_df, ["key"])
    assert_same_rows(merged_df, [(None, None), ("", 3), ("", 3), ("new", 5)])
    assert_same_rows(upsert(merged_df, source_df, ["key"]), merged_df)


def test_selects_only_new_or_higher_ranked_rows_for_upsert(spark):
    target_df = frame(
        spark, "key string, rank int", [("tie", 1), ("lost", 5), (None, None)]
    )
    source_df = frame(
        spark,
        "key string, rank int",
        [("tie", 1), ("lost", 4), (None, 0), ("new", 1), ("new", 2)],
    )
    assert_same_rows(
        select_upsert_rows(target_df, source_df, ["key"], ["rank"]),
        [(None, 0), ("new", 2)],
    )


@pytest.mark.parametrize(
    ("after", "changed"),
    [
        ([("x", None), ("x", None), ("y", "y")], 0),
        ([("x", None), ("y", "y")], 1),
        ([("x", None), (None, "x"), ("y", "y")], 2),
    ],
)
def test_compare_rows_accounts_for_duplicates_and_null_positions(spark, after, changed):
    before_df = frame(
        spark, "a string, b string", [("y", "y"), ("x", None), ("x", None)]
    )
    assert compare_rows(before_df, frame(spark, "a string, b string", after)) == (
        3,
        len(after),
        changed,
    )
