"""Tests for table storage: upserts with minimal rewrites, atomic writes, and compaction."""

from dataclasses import replace
from pathlib import Path

import pytest

from closemark.operators.lookup import Lookup
from closemark.plans.rehearsal import Rehearsal
from closemark.session import BROADCAST_LIMIT_BYTES
from closemark.snapshot import Snapshot
from closemark.sources.tables import Field, TableSpec, partition_by_month
from tests.builders import day, frame
from tests.helpers import (
    assert_same_rows,
    frames_written,
    settings,
    shuffled_rows,
    stop_before_publishing,
)

NOTES = TableSpec(
    "bronze",
    "notes",
    "The desk's notes.",
    (
        Field("name", "string", "Who's it from?"),
        Field("date", "date", "Day."),
        Field("text", "string", "Note."),
    ),
    partition_by_month("date"),
)
KEY = ["name", "date"]
MIN_PARTITION_SIZE = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
MARCH, APRIL, MAY = day(1), day(40), day(70)
ROWS = [
    ("a", MARCH, "1"),
    ("b", MARCH, "2"),
    ("b", MARCH, "2"),
    ("a", APRIL, "3"),
    (None, None, "4"),
]


@pytest.fixture
def notes(spark):
    return lambda rows: frame(spark, NOTES.schema, rows)


@pytest.fixture
def table(deployment, notes):
    table = deployment.table(NOTES)
    table.replace(notes(ROWS))
    return table


def assert_table_rows(table, expected):
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.spark.table(table.name), expected)


def test_table_is_empty_until_first_upsert(deployment, notes):
    table = deployment.table(NOTES)
    assert not table.exists() and table.read().isEmpty()
    table.upsert(notes(ROWS[:1]), KEY)
    assert_table_rows(table, ROWS[:1])


def test_upsert_rewrites_only_partitions_with_matched_rows(table, notes, either_scale):
    march_files = {path for path in table.read().inputFiles() if "month=202603" in path}
    changes = [
        ("a", APRIL, None),
        (None, None, "new"),
        ("c", MARCH, "5"),
        ("a", MAY, "6"),
    ]
    table.upsert(notes(changes), KEY)
    assert_table_rows(table, ROWS[:3] + changes)
    assert march_files and march_files <= set(table.read().inputFiles())

    table.upsert(notes(changes), KEY)
    assert_table_rows(table, ROWS[:3] + changes)


def test_upsert_preserves_unaffected_files_in_partition(
    deployment, notes, either_scale
):
    table = deployment.table(NOTES)
    rows = [(name, MARCH, "old") for name in "abc"]
    table.replace(notes(rows), arranged=True)
    original_files = set(table.read().inputFiles())
    for num_unchanged, name in ((2, "a"), (1, "b")):
        table.upsert(notes([(name, MARCH, "new")]), KEY)
        assert len(original_files & set(table.read().inputFiles())) == num_unchanged
    assert_table_rows(table, [("a", MARCH, "new"), ("b", MARCH, "new"), rows[2]])
    assert_same_rows(table.spark.read.parquet(*table.superseded_paths()), rows[:2])


def test_rows_can_move_between_partitions_or_be_deleted(table, notes):
    table.upsert(notes([("a", MAY, "moved")]), ["name"])
    assert_table_rows(table, [("a", MAY, "moved"), *ROWS[1:3], ROWS[4]])
    table.replace_keys(Lookup.of_keys(table.read(), ["name"]), notes([]))
    assert_table_rows(table, [])


def test_append_is_idempotent_per_batch_id_after_compaction(table, notes):
    table.append(notes(ROWS[:1]), batch_id=0)
    table.compact()
    table.append(notes(ROWS[:1]), batch_id=0)
    table.append(notes(ROWS[:1]), batch_id=1)
    assert_table_rows(table, ROWS + ROWS[:1] * 2)


def test_external_files_are_read_in_place_and_never_modified(
    deployment, notes, tmp_path
):
    notes(ROWS).write.parquet(str(tmp_path / "history"))
    original_contents = {
        path: path.read_bytes() for path in (tmp_path / "history").iterdir()
    }
    table = deployment.table(NOTES)
    table.adopt(str(tmp_path / "history"))
    table.upsert(notes([("c", MAY, "added")]), KEY)
    assert_table_rows(table, [*ROWS, ("c", MAY, "added")])
    table.upsert(notes([("a", MARCH, "replaced")]), KEY)
    assert_table_rows(table, [*ROWS[1:], ("c", MAY, "added"), ("a", MARCH, "replaced")])
    assert original_contents == {
        path: path.read_bytes() for path in (tmp_path / "history").iterdir()
    }


@pytest.mark.parametrize("write", ["replace", "append", "upsert", "compact"])
def test_interrupted_write_leaves_table_unchanged(table, notes, write):
    table.replace(notes(ROWS), arranged=True)
    args = {"upsert": [notes(ROWS[:2]), KEY], "compact": []}.get(
        write, [notes(ROWS[:2])]
    )
    with stop_before_publishing(NOTES):
        getattr(table, write)(*args)
    assert_table_rows(table, ROWS)


def test_reads_have_snapshot_isolation(table, notes):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("name = 'a'"))
    assert_same_rows(snapshot_df, ROWS)


def test_overwrite_updates_schema_and_preserves_comments(spark, deployment, table):
    evolved_spec = replace(
        NOTES, fields=(*NOTES.fields, Field("size", "int", "Length."))
    )
    deployment.table(evolved_spec).replace(
        table.read().selectExpr("*", "length(text) AS size")
    )
    assert spark.catalog.getTable(table.name).description == NOTES.comment
    catalog_fields = [
        (col.name, col.dataType, col.description)
        for col in spark.catalog.listColumns(table.name)
    ]
    assert catalog_fields == list(evolved_spec.fields)


def test_compaction_merges_small_table_into_one_file_per_partition(table, notes):
    table.append(notes(ROWS))
    assert table.compact() == (10, 10, 0, 6, 3)
    assert table.compact() == (10, 10, 0, 3, 3)
    assert_table_rows(table, ROWS * 2)
    assert_same_rows(table.read([202604]), [ROWS[3]] * 2)


def test_compaction_merges_small_files_and_skips_target_size_files(
    spark, deployment, notes
):
    table = deployment.table(NOTES)
    large_df = spark.range(0, 20_000, 1, 20).selectExpr(
        "sha1(string(id)) AS name", "DATE '2026-03-01' AS date", "'' text"
    )
    table.replace(
        large_df.union(notes([(name, MARCH, "") for name in "abcde"])), arranged=True
    )
    file_sizes = {
        path: path.stat().st_size
        for path in Path(table.location.removeprefix("file:")).rglob("*.parquet")
    }
    assert table.compact(target_bytes=max(file_sizes.values())) == (
        20_005,
        20_005,
        0,
        25,
        21,
    )
    assert len(table.superseded_paths()) == 5
    assert all("month=202603" in path for path in table.read().inputFiles())


def test_compaction_handles_empty_table_and_does_not_split_external_files(
    deployment, notes, tmp_path
):
    table = deployment.table(NOTES)
    assert table.compact() == (0, 0, 0, 0, 0)
    notes(ROWS).coalesce(2).write.parquet(str(tmp_path / "history"))
    table.adopt(str(tmp_path / "history"))
    assert table.compact() == (5, 5, 0, 2, 1)
    assert_table_rows(table, ROWS)


def test_compaction_keeps_large_partitions_separate(spark, deployment):
    table = deployment.table(NOTES)
    columns = [
        "sha1(string(id)) AS name",
        "date_add(DATE '2026-03-01', int(id % 60)) AS date",
        "'' AS text",
    ]
    table.replace(spark.range(0, 20_000, 1, 20).selectExpr(*columns), arranged=True)
    metrics = table.compact(target_bytes=200_000)
    assert metrics[:4] == (20_000, 20_000, 0, 40) and 2 < metrics.files_after < 10
    assert all("month=" in path for path in table.read().inputFiles())


def test_superseded_directories_are_listed_but_not_deleted(table, notes):
    assert table.superseded_paths() == []
    table.upsert(notes([("a", APRIL, "new")]), KEY)
    (superseded_dir,) = table.superseded_paths()
    assert (
        superseded_dir.endswith("month=202604")
        and Path(superseded_dir.removeprefix("file:")).is_dir()
    )
    assert_same_rows(table.spark.read.parquet(superseded_dir), [("a", APRIL, "3")])


def test_fragmented_write_and_compaction_do_not_shuffle(spark, notes, tmp_path):
    site = Rehearsal(Snapshot(spark, str(tmp_path)))
    rows = [(name, date, "") for name in "abcdef" for date in (MARCH, APRIL)]
    with frames_written() as written_dfs:
        site.store_scattered(NOTES, notes(rows).coalesce(1))
        assert site.table(NOTES).compact() == (12, 12, 0, 12, 2)
    assert written_dfs and not any(map(shuffled_rows, written_dfs))
    assert_table_rows(site.table(NOTES), rows)


def make_march_notes(spark, step, text):
    ids_df = spark.range(0, 10_000, step, 2)
    return ids_df.selectExpr(
        "sha1(string(nullif(id, 0))) AS name",
        "DATE '2026-03-01' AS date",
        f"'{text}' AS text",
    )


def test_partition_rewrite_uses_multiple_tasks_for_stateful_stream_input(
    spark, deployment, as_if_huge
):
    table = deployment.table(NOTES)
    stream_session = spark.newSession()
    stream_session.conf.set("spark.sql.adaptive.enabled", "false")
    table.replace(make_march_notes(spark, 1, "old"), arranged=True)
    updates = Lookup(make_march_notes(stream_session, 10_000, "new"), KEY)
    with settings(
        spark,
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            MIN_PARTITION_SIZE: "1k",
        },
    ):
        table.replace_keys(updates, updates.rows)
    rows_per_file = [
        count
        for _, count in table.read().groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == 10_000 and max(rows_per_file) < 6_000


def test_upsert_above_broadcast_limit_does_not_shuffle_unchanged_rows(
    spark, deployment
):
    table = deployment.table(NOTES)
    existing_df = make_march_notes(spark, 1, "old")
    updates_df = make_march_notes(spark, 7, "new")
    table.replace(existing_df.union(existing_df), arranged=True)
    with settings(
        spark, {BROADCAST_LIMIT_BYTES.key: "20000"}
    ), frames_written() as written_dfs:
        table.upsert(updates_df, KEY)
    assert sum(map(shuffled_rows, written_dfs)) == updates_df.count()
    unchanged_df = existing_df.exceptAll(make_march_notes(spark, 7, "old"))
    assert_table_rows(table, unchanged_df.union(unchanged_df).union(updates_df))
