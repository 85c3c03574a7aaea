"""Read bulk price history directly from ZIP archives.

Archives are never loaded into memory, and large ones are split across tasks. A first pass reads only the central
directories and groups members into splits, which are then distributed and decompressed as streams.
"""

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closemark.operators.lookup import Lookup
from closemark.scratch import materialize
from closemark.session import SHUFFLE_PARTITIONS
from closemark.sources.landing import list_files, resolve_filesystem
from closemark.sources.price_csv import BULK_SUFFIX, parse_bulk_text

SPLIT_BYTES = 64 * 1024 * 1024

_CENTRAL_DIRECTORY_SIGNATURE = b"PK\x01\x02"
_READ_BUFFER_BYTES = 4 * 1024 * 1024
_CHUNK_CHARS = 4 * 1024 * 1024
_SPLIT_SCHEMA = pa.schema(
    [("path", pa.string()), ("first_member", pa.int64()), ("end_member", pa.int64())]
)
_CHUNK_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("path", "member_path", "text", "error")]
)

# Exceptions raised by zipfile and its codecs for corrupt, encrypted or unsupported content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


class StorageFailure(Exception):
    """A storage I/O error that does not imply a corrupt archive. The task fails and Spark retries it."""


class ExtractedArchives(NamedTuple):
    bars: DataFrame
    unreadable: DataFrame


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List ``path``, ``archive_name``, ``bytes`` and ``landed_at`` for each file in a folder, with any extension."""
    return list_files(spark, folder).withColumnRenamed("file_name", "archive_name")


def extract_archives(
    archives: DataFrame, run_bytes: int = SPLIT_BYTES
) -> ExtractedArchives:
    """Extract bars, tagged with ``archive_name`` and ``member_path``, and report unreadable archives.

    An archive with any corruption produces no bars, and one ``unreadable`` row with its ``error`` instead.
    """
    num_partitions = SHUFFLE_PARTITIONS.of(archives.sparkSession)
    paths_df = archives.select("path").repartition(
        archives.sparkSession.sparkContext.defaultParallelism, "path"
    )
    splits_df = paths_df.mapInArrow(
        lambda batches: _plan_runs(batches, run_bytes), from_arrow_schema(_SPLIT_SCHEMA)
    )
    decompressed_df = splits_df.repartition(
        num_partitions, "path", "first_member"
    ).mapInArrow(_decompress_splits, from_arrow_schema(_CHUNK_SCHEMA))
    # Rebalance so the chunks of a very large member are parsed in parallel.
    chunks_df = materialize(
        _with_archive_name(decompressed_df).drop("path").hint("rebalance")
    )

    errors_df = (
        chunks_df.where("error IS NOT NULL")
        .groupBy("archive_name")
        .agg(F.min("error").alias("error"))
    )
    error_lookup = Lookup(errors_df, ["archive_name"])
    bars_df = parse_bulk_text(
        error_lookup.missing(chunks_df).select("archive_name", "member_path", "text")
    )
    return ExtractedArchives(bars_df, error_lookup.rows)


def _with_archive_name(rows: DataFrame) -> DataFrame:
    return rows.withColumn("archive_name", F.substring_index("path", "/", -1))


@contextmanager
def _wrap_storage_errors() -> Iterator[None]:
    try:
        yield
    except (OSError, pa.ArrowException) as error:
        raise StorageFailure(str(error)) from error


class _StorageFileReader(io.RawIOBase):
    """A seekable reader that raises read errors as ``StorageFailure`` to distinguish them from corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._position = file, 0

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._file.size() - self._position)
        with _wrap_storage_errors():
            data = (
                self._file.read_at(bytes_to_read, self._position)
                if bytes_to_read > 0
                else b""
            )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origin = {
            io.SEEK_SET: 0,
            io.SEEK_CUR: self._position,
            io.SEEK_END: self._file.size(),
        }[whence]
        if origin + offset < 0:
            raise OSError("The position lies before the start of the file.")
        self._position = origin + offset
        return self._position

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True


@contextmanager
def _open_archive(address: str) -> Iterator[zipfile.ZipFile]:
    with _wrap_storage_errors():
        filesystem, path = resolve_filesystem(address)
        file = filesystem.open_input_file(path)
    # Buffer reads: zipfile reads a few kilobytes at a time, and each read is a request on an object store.
    with file, zipfile.ZipFile(
        io.BufferedReader(_StorageFileReader(file), _READ_BUFFER_BYTES)
    ) as archive:
        # A corrupt length field makes zipfile silently parse subsequent central directory entries as a comment.
        if any(
            _CENTRAL_DIRECTORY_SIGNATURE in member.comment
            for member in archive.infolist()
        ):
            raise zipfile.BadZipFile("The directory is damaged")
        yield archive


def _plan_runs(
    batches: Iterable[pa.RecordBatch], run_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            starts = _find_split_starts(path, run_bytes)
            yield pa.record_batch(
                [[path] * len(starts), starts, [*starts[1:], None]],
                schema=_SPLIT_SCHEMA,
            )


def _find_split_starts(path: str, run_bytes: int) -> list[int]:
    """Return each split's first member index. An unreadable archive gets one split, which reports the error."""
    try:
        with _open_archive(path) as archive:
            sizes = [member.file_size for member in archive.infolist()]
    except _CORRUPT_ARCHIVE_ERRORS:
        return [0]
    starts, current_split_bytes = [0], 0
    for index, size in enumerate(sizes):
        if current_split_bytes >= run_bytes:
            starts.append(index)
            current_split_bytes = 0
        current_split_bytes += size
    return starts


def _decompress_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for chunk in _decompress_members(**split):
            buffer.append(chunk)
            buffered_chars += len(chunk.get("text", ""))
            if buffered_chars >= _CHUNK_CHARS:
                yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
                buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)


def _decompress_members(
    path: str, first_member: int, end_member: int | None
) -> Iterator[dict[str, str]]:
    """Yield chunks of data lines from a split's price files. Other members are read only to verify checksums."""
    try:
        with _open_archive(path) as archive:
            for member in archive.infolist()[first_member:end_member]:
                for text in _read_chunks_after_header(archive, member):
                    if member.filename.endswith(BULK_SUFFIX):
                        yield {
                            "path": path,
                            "member_path": member.filename,
                            "text": text,
                        }
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"path": path, "error": f"{type(error).__name__}: {error}"}


def _read_chunks_after_header(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[str]:
    """Yield a member's text in line-aligned chunks, skipping the header (the first non-blank line)."""
    with io.TextIOWrapper(
        archive.open(member), encoding="utf-8-sig", errors="replace", newline="\n"
    ) as stream:
        while stream.readline().isspace():
            pass
        while text := stream.read(_CHUNK_CHARS):
            yield text + stream.readline()
