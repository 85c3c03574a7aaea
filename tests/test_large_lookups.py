"""Tests that lookups above the broadcast limit return exact results and shuffle few fact table rows."""

import pytest

from closemark.operators.asof import asof_join
from closemark.operators.lookup import Lookup
from closemark.session import BROADCAST_LIMIT_BYTES
from tests.helpers import assert_same_rows, settings, shuffled_rows


def broadcast_limit(spark, limit_bytes):
    return settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            BROADCAST_LIMIT_BYTES.key: str(limit_bytes),
        },
    )


def names(spark, step):
    return spark.range(0, 10_000, step).selectExpr(
        "id AS number", "string(nullif(id, 0)) AS name"
    )


@pytest.mark.parametrize("limit, most_shuffled", [(2_000, 1_200), (200, 6_000)])
def test_only_candidate_matches_are_shuffled(spark, limit, most_shuffled):
    facts_df = names(spark, 1)
    lookup_df = names(spark, 20)
    with broadcast_limit(spark, limit):
        lookup = Lookup.of_keys(lookup_df, ["name"])
        assert not lookup.keys_are_broadcast
        for actual, expected in (
            (lookup.matching(facts_df), lookup_df),
            (lookup.missing(facts_df), facts_df.filter("number % 20 > 0")),
        ):
            assert shuffled_rows(actual) < most_shuffled
            assert_same_rows(actual, expected)


def test_lookup_matches_keys_of_narrower_type(spark):
    with broadcast_limit(spark, 2_000):
        lookup = Lookup.of_keys(
            names(spark, 20).selectExpr("int(number) AS number"), ["number"]
        )
        assert_same_rows(lookup.matching(names(spark, 1)), names(spark, 20))


@pytest.mark.parametrize("limit, is_broadcast", [(20_000, False), (100_000, True)])
def test_keys_are_broadcast_only_if_hash_table_fits_limit(spark, limit, is_broadcast):
    with broadcast_limit(spark, limit):
        assert (
            Lookup.of_keys(names(spark, 20), ["name"]).keys_are_broadcast
            == is_broadcast
        )


def test_asof_join_avoids_shuffling_hot_keys_when_left_is_stored(spark):
    trades_df = spark.range(5_000).selectExpr(
        "nullif(if(id < 4750, id % 2, id % 70), 69) AS symbol",
        "date_from_unix_date(int(id % 23)) AS traded",
    )
    closes_df = spark.range(600).selectExpr(
        "id % 60 AS symbol", "date_from_unix_date(int(id / 60) * 2 + 1) AS day", "id"
    )
    expected = asof_join(trades_df, closes_df, ["symbol"], "traded", "day")
    with broadcast_limit(spark, 4_000):
        actual = asof_join(
            trades_df, closes_df, ["symbol"], "traded", "day", left_is_stored=True
        )
        assert 0 < shuffled_rows(actual) < 400
        assert_same_rows(actual, expected)
