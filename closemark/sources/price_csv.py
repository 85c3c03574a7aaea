"""Parse daily bars from CSV: per-ticker window files and the bulk download format.

Files in a folder, files stored in a table and archive members are all split into data lines and passed to
the same parser. Fields map to a fixed schema by position, and the header is ignored. A missing or
malformed field becomes null without affecting the rest of the line.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from closemark.functions.parsing import (
    parse_compact_date,
    parse_date,
    parse_decimal,
    parse_whole_number,
)
from closemark.functions.structs import evaluate_fields_once
from closemark.session import SHUFFLE_PARTITIONS
from closemark.sources.folders import WITHOUT_CHECKSUM_FILES, Folder
from closemark.sources.landing import relative_source_path, with_landed_file_name

# The fields of the two formats, in file order.
WINDOW_FIELDS = ("date", "open", "high", "low", "close", "volume")
BULK_FIELDS = (
    "ticker",
    "period",
    "date",
    "time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "open_interest",
)
BULK_SUFFIX = ".txt"

# A window file is named TICKER_START_END.csv.
_WINDOW_FILE_NAME_PATTERN = r"(?s)^(.+)_(\d{8})_(\d{8})\.csv\z"
# Spark's text sources decompress files with these extensions, and fail if they are actually plain text.
_COMPRESSED_EXTENSIONS = (
    "gz",
    "gzip",
    "bz2",
    "deflate",
    "lz4",
    "snappy",
    "zst",
    "zstd",
)
_HEADER_PATTERN = r"^\x{FEFF}?[\x00-\x20]*+[^\n]*+"
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'

_LINE_READER_OPTIONS = {
    # With no quoting and a separator that never occurs, the CSV source yields whole lines. Unlike the text
    # source it drops each file's header and blank lines, and it still splits large files across tasks.
    "header": "true",
    "sep": "\x1f\x1e\x1d\x1c",
    "quote": "",
    "lineSep": "\n",
    **WITHOUT_CHECKSUM_FILES,
}


class WindowFileNameParts(NamedTuple):
    ticker: Column
    start_key: Column
    end_key: Column


def window_file_name(
    symbol: Column | str, start_key: Column | str, end_key: Column | str
) -> Column:
    return F.format_string("%s_%s_%s.csv", symbol, start_key, end_key)


def parse_window_file_name(file_name: Column | str) -> WindowFileNameParts:
    """Extract the ticker and ``yyyyMMdd`` dates from a window file name. All are ``''`` if it does not match."""
    return WindowFileNameParts(
        *(
            F.regexp_extract(file_name, _WINDOW_FILE_NAME_PATTERN, group)
            for group in (1, 2, 3)
        )
    )


def is_hidden(name_col: str) -> Column:
    """Return whether the file name starts with an underscore or a dot. Such files are skipped."""
    return F.col(name_col).startswith("_") | F.col(name_col).startswith(".")


def read_window_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read bars from a landing folder using ``spark.read`` or ``spark.readStream``.

    The ticker comes from the file name and is ``''`` if the name does not match the pattern. Hidden files are
    skipped. All others are read as plain text, regardless of extension.
    """
    reader = reader.option("recursiveFileLookup", True)
    has_codec_suffix = F.col("_metadata.file_name").rlike(
        rf"(?i)\.({'|'.join(_COMPRESSED_EXTENSIONS)})\z"
    )
    lines_df = with_landed_file_name(
        _read_lines(reader, folder).filter(~has_codec_suffix), folder, "_source_file"
    )
    files_df = with_landed_file_name(
        _read_whole_files(reader, folder, _COMPRESSED_EXTENSIONS),
        folder,
        "_source_file",
    )
    return _parse_window_bars(
        lines_df.unionByName(_extract_data_lines(files_df, "_source_file")).filter(
            ~is_hidden("_source_file")
        )
    )


def parse_window_files(files_df: DataFrame) -> DataFrame:
    """Like :func:`read_window_files`, for files stored as rows of ``file_name`` and ``content``."""
    return _parse_window_bars(
        _repartition_lines(files_df.filter(~is_hidden("file_name")), "file_name")
    )


def read_bulk_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read bars from the text files under ``root``, tagged with each file's relative path."""
    lines_df = _read_lines(
        spark.read.options(recursiveFileLookup=True, pathGlobFilter=f"*{BULK_SUFFIX}"),
        root,
    )
    with_source_df = lines_df.withColumn(
        "_source_file", relative_source_path(Folder(spark, root))
    )
    return _parse_bulk_bars(with_source_df.filter(~_has_hidden_part("_source_file")))


def parse_bulk_files(files_df: DataFrame) -> DataFrame:
    """Like :func:`read_bulk_tree`, for files stored as rows of ``file_path`` and ``content``."""
    bulk_files_df = files_df.filter(
        F.col("file_path").endswith(BULK_SUFFIX) & ~_has_hidden_part("file_path")
    )
    return _parse_bulk_bars(_repartition_lines(bulk_files_df, "file_path"))


def parse_bulk_text(text_df: DataFrame) -> DataFrame:
    """Parse bars from the ``text`` column, which must contain complete data lines. Other columns are preserved."""
    return _parse_bulk_bars(_explode_lines(text_df))


def _has_hidden_part(path_col: str) -> Column:
    return F.col(path_col).rlike("(^|/)[_.]")


def _read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    return reader.schema("line string").options(**_LINE_READER_OPTIONS).csv(path)


def _read_whole_files(
    reader: DataFrameReader | DataStreamReader, path: str, extensions: Sequence[str]
) -> DataFrame:
    """Read one row per file matching ``extensions``, ignoring case. The binary source does not decompress."""
    extension_glob = re.sub(
        "[a-z]", lambda match: f"[{match[0]}{match[0].upper()}]", ",".join(extensions)
    )
    reader = reader.option("pathGlobFilter", f"*.{{{extension_glob}}}")
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return (
        reader.format("binaryFile")
        .schema(schema)
        .options(**WITHOUT_CHECKSUM_FILES)
        .load(path)
    )


def _repartition_lines(files_df: DataFrame, path_col: str) -> DataFrame:
    """Extract and repartition data lines for parallel parsing, since even a large file is a single input row."""
    return _extract_data_lines(files_df, path_col).repartition(
        SHUFFLE_PARTITIONS.of(files_df.sparkSession)
    )


def _extract_data_lines(files_df: DataFrame, path_col: str) -> DataFrame:
    body = F.regexp_replace(F.col("content").cast("string"), _HEADER_PATTERN, "")
    return _explode_lines(
        files_df.select(F.col(path_col).alias("_source_file"), body.alias("text"))
    )


def _explode_lines(text_df: DataFrame) -> DataFrame:
    lines_df = text_df.withColumn("line", F.explode(F.split("text", "\n"))).drop("text")
    return lines_df.filter(F.col("line").rlike(r"[^\x00-\x20]"))


def _fields(lines_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Extract each line's leading fields. Properly quoted fields may contain commas; malformed quoting yields null."""
    line = F.col("line")
    line = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    quote_aware_parts = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    parts = F.when(F.col("line").contains('"'), quote_aware_parts).otherwise(
        F.split(line, ",", len(field_names) + 1)
    )

    def extract_field(position: int) -> Column:
        text = F.get("_parts", position)
        text = F.when(
            text.startswith('"'),
            F.regexp_extract(text, rf"^{_QUOTED_FIELD_PATTERN}\z", 1),
        ).otherwise(text)
        return F.nullif(text, F.lit(""))

    passthrough_cols = lines_df.drop("line").columns
    fields = F.struct(
        *(
            extract_field(position).alias(name)
            for position, name in enumerate(field_names)
        )
    )
    return lines_df.select(
        evaluate_fields_once(F.struct(parts.alias("_parts"))), *passthrough_cols
    ).select(evaluate_fields_once(fields), *passthrough_cols)


def _parse_window_bars(lines_df: DataFrame) -> DataFrame:
    ticker = parse_window_file_name("_source_file").ticker.alias("ticker")
    return _fields(lines_df, WINDOW_FIELDS).select(
        ticker, _typed_bar_struct(parse_date(F.col("date"))), "_source_file"
    )


def _parse_bulk_bars(lines_df: DataFrame) -> DataFrame:
    passthrough_cols = lines_df.drop("line").columns
    return _fields(lines_df, BULK_FIELDS).select(
        "ticker",
        _typed_bar_struct(parse_compact_date(F.col("date"))),
        *passthrough_cols,
    )


def _typed_bar_struct(date: Column) -> Column:
    price_cols = [
        parse_decimal(F.col(name)).alias(name)
        for name in ("open", "high", "low", "close")
    ]
    return evaluate_fields_once(
        F.struct(
            date.alias("date"),
            *price_cols,
            parse_whole_number(F.col("volume")).alias("volume"),
        )
    )
