"""Write rows as named files from the executors, and read files back as rows."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from closemark.functions.text import decode_path
from closemark.session import SHUFFLE_PARTITIONS, measure
from closemark.sources.folders import Folder

_MAX_NAME_BYTES = 255
# Hadoop's suffix for a file that is still being copied.
_IN_PROGRESS_SUFFIX = "._COPYING_"

# Invalid file names are hex-encoded under this folder and split into nested directories as needed.
_ENCODED_NAMES_FOLDER = "spelled-names"
_PATH_SEGMENT_CHARS = 240
_MAX_ENCODABLE_NAME_BYTES = 1_500

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "file_name": pa.string(),
        "bytes": pa.int64(),
        "landed_at": pa.timestamp("us", "UTC"),
    }
)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path, for use inside a task."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def save_files(
    df: DataFrame, folder: str, path_col: str, content_col: str
) -> DataFrame:
    """Write each row's ``content_col`` to the relative path in ``path_col`` when the result is evaluated.

    The result replaces the content with ``file_bytes``. It is null, and nothing is written, if the path or
    content is null or the path is not valid inside ``folder``. Each file is written to a hidden temporary
    path first, so readers never see partial files and task retries are idempotent.
    """
    target = Folder(df.sparkSession, folder)
    target.create()
    folder_uri = target.address

    def save_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(folder_uri)
        for batch in batches:
            files = zip(batch[path_col].to_pylist(), batch[content_col])
            sizes = [
                _save_file(filesystem, root, path, data.as_py()) for path, data in files
            ]
            yield batch.drop_columns([content_col]).append_column(
                "file_bytes", pa.array(sizes, pa.int64())
            )

    schema = StructType(
        [*df.drop(content_col).schema, StructField("file_bytes", LongType())]
    )
    return df.withColumn(content_col, F.col(content_col).cast("binary")).mapInArrow(
        save_batches, schema
    )


def write_files_to_folder(files_df: DataFrame, folder: str, path_col: str) -> str:
    """Write each row's text or binary ``content`` to a file in ``folder`` and return the folder path."""
    saved_df = save_files(
        files_df.select(path_col, "content"), folder, path_col, "content"
    )
    rejected_path = measure(
        saved_df, name=F.min(F.when(F.isnull("file_bytes"), F.col(path_col)))
    ).name
    if rejected_path is not None:
        raise ValueError(f"{rejected_path!r} is no valid path inside {folder}.")
    return folder


def safe_storage_path(file_name: Column) -> Column:
    """Return a file's relative storage path: its name if valid, otherwise a hex-encoded path.

    :func:`with_landed_file_name` recovers the original name, unless it was too long to encode and was hashed.
    """
    name_or_hash = F.when(
        F.octet_length(file_name) <= _MAX_ENCODABLE_NAME_BYTES, file_name
    ).otherwise(F.sha2(file_name, 256))
    encoded_path = F.regexp_replace(
        F.hex(name_or_hash), f"(.{{{_PATH_SEGMENT_CHARS}}})(?=.)", "$1/"
    )
    needs_encoding = file_name.rlike(r"[/\x00]") | (
        F.octet_length(file_name) > _MAX_NAME_BYTES
    )
    return F.when(
        needs_encoding, F.concat(F.lit(f"{_ENCODED_NAMES_FOLDER}/"), encoded_path)
    ).otherwise(file_name)


def with_landed_file_name(df: DataFrame, folder: str, output_col: str) -> DataFrame:
    """Filter a recursive read of ``folder`` to top-level and encoded-name files, and add the decoded file name."""
    path = relative_source_path(Folder(df.sparkSession, folder))
    # The cheap check comes first, so rows from ordinary files short-circuit the second one.
    is_encoded = F.col("_metadata.file_path").contains(
        _ENCODED_NAMES_FOLDER
    ) & path.startswith(f"{_ENCODED_NAMES_FOLDER}/")
    decoded_name = F.unhex(
        F.regexp_replace(path, f"^{_ENCODED_NAMES_FOLDER}|/", "")
    ).cast("string")
    file_name = F.when(is_encoded, decoded_name).otherwise(
        decode_path("_metadata.file_name")
    )
    return df.where(is_encoded | ~path.contains("/")).withColumn(output_col, file_name)


def relative_source_path(folder: Folder) -> Column:
    """Return the path of each row's source file, relative to ``folder``."""
    absolute_path = decode_path(
        F.regexp_replace("_metadata.file_path", r"^[^:/]+:(//[^/]*)?", "")
    )
    return F.substr(absolute_path, F.lit(len(folder.absolute_path.rstrip("/")) + 2))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``path``, ``file_name``, ``bytes`` and ``landed_at`` for each fully written file in a folder.

    The listing runs in a single task. Unlike Spark's own listing, it includes hidden and empty files.
    """
    folder_uri = Folder(spark, folder).address

    def list_folder(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_filesystem(folder_uri)
        files = {
            entry.base_name: entry
            for entry in filesystem.get_file_info(fs.FileSelector(path))
            if entry.is_file
        }
        checksum_files = {f".{name}.crc" for name in files}
        rows = [
            {
                "path": f"{folder_uri}/{name}",
                "file_name": name,
                "bytes": entry.size,
                "landed_at": entry.mtime,
            }
            for name, entry in sorted(files.items())
            if name not in checksum_files and not name.endswith(_IN_PROGRESS_SUFFIX)
        ]
        yield pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)

    return spark.range(1, numPartitions=1).mapInArrow(
        list_folder, from_arrow_schema(_LISTING_SCHEMA)
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files as ``file_name``, text ``content`` and ``landed_at``. Inverse of :func:`write_files_to_folder`."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            filesystem, path = resolve_filesystem(file_row["path"][0].as_py())
            with filesystem.open_input_stream(path, compression=None) as stream:
                content = pa.array([stream.read().decode(errors="replace")])
            yield file_row.select(["file_name", "landed_at"]).add_column(
                1, "content", content
            )

    listing_df = list_files(spark, folder).repartition(
        SHUFFLE_PARTITIONS.of(spark), "path"
    )
    files_df = listing_df.mapInArrow(
        read_batches, "file_name string, content string, landed_at timestamp"
    )
    if not Folder(spark, folder).holds(_ENCODED_NAMES_FOLDER):
        return files_df
    encoded_df = spark.read.load(
        f"{folder}/{_ENCODED_NAMES_FOLDER}", "binaryFile", recursiveFileLookup=True
    )
    decoded_df = with_landed_file_name(encoded_df, folder, "file_name")
    return files_df.union(
        decoded_df.selectExpr("file_name", "string(content)", "modificationTime")
    )


def _save_file(
    filesystem: fs.FileSystem, root: str, relative_path: str | None, data: bytes | None
) -> int | None:
    if (
        relative_path is None
        or data is None
        or not _is_safe_relative_path(relative_path)
    ):
        return None
    path = f"{root}/{relative_path}"
    parent = posixpath.dirname(path)
    if parent != root:
        filesystem.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}{_IN_PROGRESS_SUFFIX}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(data)
    filesystem.move(temp_path, path)
    return len(data)


def _is_safe_relative_path(relative_path: str) -> bool:
    return all(
        part not in ("", ".", "..")
        and "\0" not in part
        and len(part.encode()) <= _MAX_NAME_BYTES
        for part in relative_path.split("/")
    )
