"""Tests for reading and landing source files. All files are synthetic, and any corruption is deliberate."""

import zipfile
from pathlib import Path

import pytest

from closemark.plans import queries
from closemark.plans.bulk_job import ARCHIVE_PRICES, UNREADABLE_ARCHIVES, load_archives
from closemark.snapshot import Snapshot
from closemark.sources import price_csv
from closemark.sources.archives import extract_archives, list_archives
from closemark.sources.landing import write_files_to_folder
from tests.builders import (
    BULK_HEADER,
    make_bulk_csv,
    day,
    frame,
    load_time,
    make_window_csv,
    zipped,
)
from tests.helpers import (
    assert_same_rows,
    extract_archive_bars,
    collect_rows,
    run_reference_sql,
)


def test_malformed_field_becomes_null_without_affecting_other_fields(spark, tmp_path):
    lines = [
        "",
        "head",
        "2026-03-05,1,2,0.5,1.5,9.5",
        "",
        'soon,#REF,2,,"1.5","1,000",extra',
        "2026-03-06,1",
        ",",
    ]
    (tmp_path / "^A+B C_P.US_20260301_20260309.csv").write_bytes(
        "\r\n".join(lines).encode()
    )
    assert_same_rows(
        price_csv.read_window_files(spark.read, str(tmp_path)).drop("_source_file"),
        [
            ("^A+B C_P.US", day(5), 1.0, 2.0, 0.5, 1.5, None),
            ("^A+B C_P.US", None, None, 2.0, None, 1.5, None),
            ("^A+B C_P.US", day(6), 1.0, None, None, None, None),
            ("^A+B C_P.US", None, None, None, None, None, None),
        ],
    )


def test_read_tolerates_malformed_lines_and_files(spark, tmp_path):
    files = {
        "WIDE_20260301_20260309.csv": (
            make_window_csv({5: 1}) + ",x" * 30_000
        ).encode(),
        "EX:COLON_20260301_20260309.csv": make_window_csv({5: 2}).encode("utf-8-sig"),
        "JUNK_20260301_20260309.csv": b'head\n"\xff\xfe'
        + b"\x00" * 30_000
        + b"y" * 2_000_000,
        "half written.csv.gz": b"\x1f\x8b",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    bars = price_csv.read_window_files(spark.read, str(tmp_path))
    assert_same_rows(
        bars.select("ticker", "close"),
        [("WIDE", 1.0), ("EX:COLON", 2.0), ("JUNK", None)],
    )


@pytest.mark.parametrize(
    "odd_field", ['"' + "," * 25_000 + '"', "1\r2"], ids=["many commas", "lone CR"]
)
def test_embedded_delimiters_do_not_split_row_in_any_format(spark, tmp_path, odd_field):
    bulk_csv = f"{BULK_HEADER}\nS,D,20260305,0,{odd_field},2,0.5,1.5,100,0\r\n"
    files = {
        "window/S_20260301_20260309.csv": f"head\n2026-03-05,{odd_field},2,0.5,1.5,100\r\n".encode(),
        "tree/s.txt": bulk_csv.encode(),
        "archives/_retry.zip": zipped({"s.txt": bulk_csv}),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(content)
    for bars in (
        price_csv.read_window_files(spark.read, f"{tmp_path}/window"),
        price_csv.read_bulk_tree(spark, f"{tmp_path}/tree"),
        extract_archives(list_archives(spark, f"{tmp_path}/archives")).bars,
    ):
        assert [row[:7] for row in collect_rows(bars)] == [
            ("S", day(5), None, 2.0, 0.5, 1.5, 100)
        ]


@pytest.mark.parametrize("name", ["GZ_20260101_20260109.csv.gz", "prices.BZ2"])
def test_uncompressed_file_with_compression_suffix_is_read_as_plain_text(
    spark, tmp_path, name
):
    (tmp_path / name).write_text(make_window_csv({5: 7}))
    bars = price_csv.read_window_files(spark.read, str(tmp_path))
    assert_same_rows(bars.select("ticker", "close", "_source_file"), [("", 7.0, name)])


def test_parsing_files_stored_in_table_matches_reference(spark, any_dir):
    snapshot = Snapshot(spark, any_dir)
    assert_same_rows(
        price_csv.parse_window_files(snapshot.read("price_files")),
        run_reference_sql(any_dir, "price_files_parse"),
    )
    assert_same_rows(
        price_csv.parse_bulk_files(snapshot.read("bulk_files")),
        run_reference_sql(any_dir, "bulk_tree_load"),
    )


def test_archive_load_matches_extracted_members(spark, any_dir):
    assert_same_rows(
        queries.bulk_archive_load(spark, any_dir), extract_archive_bars(any_dir)
    )


def test_corrupt_member_marks_whole_archive_unreadable(spark, deployment):
    members = {f"us/{i}.txt": make_bulk_csv(f"S{i}", {5: 1, 6: 2}) for i in range(6)}
    valid_zip = zipped(members, zipfile.ZIP_STORED)
    bad_crc_zip = valid_zip.replace(b"S5,D", b"S5,X")
    corrupt_archives = {
        "flipped.zip": bad_crc_zip,
        "cut.zip": valid_zip[:-10],
        "page.zip": b"<html>",
        "nil.zip": b"",
    }
    for name, content in {"good.zip": valid_zip, **corrupt_archives}.items():
        Path(deployment.landing_folder, name).write_bytes(content)
    per_member_bars, _ = extract_archives(
        list_archives(spark, deployment.landing_folder), run_bytes=1
    )
    assert_same_rows(
        per_member_bars.groupBy("archive_name").count(), [("good.zip", 12)]
    )

    load_archives(deployment, deployment.landing_folder, load_time(9))
    assert_same_rows(
        deployment.read(ARCHIVE_PRICES).drop("_ingested_at"), per_member_bars
    )
    assert_same_rows(
        deployment.read(UNREADABLE_ARCHIVES).select("archive_name"),
        [(name,) for name in corrupt_archives],
    )


def test_single_byte_corruption_never_fails_load_or_yields_wrong_rows(spark, tmp_path):
    valid_zip = zipped(
        {"a.txt": make_bulk_csv("A", {5: 1}), "b.txt": make_bulk_csv("B", {5: 2})}
    )
    for offset in range(len(valid_zip)):
        corrupt_zip = bytearray(valid_zip)
        corrupt_zip[offset] ^= 0xFF
        (tmp_path / f"{offset}.zip").write_bytes(corrupt_zip)
    bars, unreadable = extract_archives(list_archives(spark, str(tmp_path)))
    num_readable = len(valid_zip) - unreadable.count()
    assert 0 < num_readable < len(valid_zip) / 2
    assert_same_rows(
        bars.groupBy("ticker", "close").count(),
        [("A", 1.0, num_readable), ("B", 2.0, num_readable)],
    )


def test_member_spanning_multiple_chunks_preserves_all_lines(spark, tmp_path):
    lines = (f"S,D,20260305,0,1,1,1,1,{volume},0\r\n" for volume in range(300_000))
    (tmp_path / "large.zip").write_bytes(
        zipped({"s.txt": f"\r\n{BULK_HEADER}\r\n" + "".join(lines)})
    )
    bars, _ = extract_archives(list_archives(spark, str(tmp_path)))
    assert collect_rows(bars.selectExpr("count(*)", "sum(volume)")) == [
        (300_000, sum(range(300_000)))
    ]


def test_storage_failure_is_not_treated_as_corrupt_archive(spark, tmp_path):
    with pytest.raises(Exception, match="StorageFailure"):
        extract_archives(frame(spark, "path string", [(f"file:{tmp_path}/gone.zip",)]))


@pytest.mark.parametrize(
    "path", ["../outside.txt", "/outside.txt", "a/../../outside.txt"]
)
def test_write_files_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(ValueError, match="no valid path"):
        write_files_to_folder(
            frame(spark, "path string, content string", [(path, "x")]),
            str(tmp_path / "inside"),
            "path",
        )
    assert [entry.name for entry in tmp_path.rglob("*")] == ["inside"]
