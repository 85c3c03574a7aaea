"""Copy-on-write Parquet tables with versioned manifests.

Plain Parquet has no MERGE, and overwriting in place loses rows if the job fails midway. Every write therefore
goes to a new directory, and a manifest lists the current directories and files. Changes become visible to readers
only when the next manifest is committed. Nothing is deleted, so a DataFrame keeps reading the snapshot it was
created from, even if Spark recomputes it after losing an executor. A table supports one writer at a time.
"""

import json
import posixpath
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closemark.functions.dates import month_number, utc_month_number
from closemark.operators.bitmaps import bitmap_mask
from closemark.operators.lookup import Lookup
from closemark.operators.merge import compare_rows
from closemark.session import run_in_parallel, measure
from closemark.sources.folders import Folder

TARGET_FILE_BYTES = 128 * 1024 * 1024
HASH_PARTITIONS = 8

_ROW_LOCATION_EXPRS = ("_metadata.file_path AS _file", "_metadata.row_index AS _row")

# Partition values to scan, or None to scan all partitions.
PartitionFilter = Container[int] | None


class Field(NamedTuple):
    name: str
    type: str
    comment: str


class Partitioning(NamedTuple):
    """A partition scheme with directories named ``name=N``, where N is derived from ``columns``."""

    name: str
    columns: tuple[str, ...]
    function: Callable[..., Column]

    @property
    def value(self) -> Column:
        return self.function(*self.columns)


def partition_by_month(date_col: str) -> Partitioning:
    return Partitioning("month", (date_col,), month_number)


def partition_by_utc_month(timestamp_col: str) -> Partitioning:
    return Partitioning("month", (timestamp_col,), utc_month_number)


def partition_by_hash(*columns: str) -> Partitioning:
    return Partitioning(
        "bucket", columns, lambda *key: F.pmod(F.xxhash64(*key), F.lit(HASH_PARTITIONS))
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's layer, name, comment, schema and partitioning."""

    layer: str
    name: str
    comment: str
    fields: tuple[Field, ...]
    partitioning: Partitioning | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def partitions_of(self, columns: Sequence[str]) -> Column:
        """Return an aggregate that collects partition values, or null if they cannot be derived from ``columns``."""
        if self.partitioning and set(self.partitioning.columns) <= set(columns):
            return F.collect_set(self.partitioning.value)
        return F.lit(None)


class Compaction(NamedTuple):
    rows_before: int
    rows_after: int
    rows_changed: int
    files_before: int
    files_after: int


class _Edition(NamedTuple):
    """The manifest of one table version: its paths, last micro-batch ID, and whether one stream wrote all its rows."""

    number: int = 0
    paths: Sequence[str] = ()
    batch_id: int | None = None
    streamed: bool = False

    def includes(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id == self.batch_id

    def continues_with(self, batch_id: int | None) -> bool:
        return batch_id is not None and (
            not self.number or (self.streamed and batch_id >= self.batch_id)
        )

    def after(self, batch_id: int | None) -> "_Edition":
        last_batch_id = self.batch_id if batch_id is None else batch_id
        return self._replace(
            batch_id=last_batch_id, streamed=self.continues_with(batch_id)
        )


class StoredTable:
    """A table stored under ``location``. If ``name`` is given, it is also registered in the catalog with its comments.

    Write methods that accept a ``batch_id`` skip a replay of the latest committed micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        location: str,
        name: str | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.name = name
        self.location = Folder(spark, location).address
        self._editions = Folder(spark, f"{self.location}/_editions")

    def exists(self) -> bool:
        return self._editions.holds(_manifest_file_name(1))

    def belongs_to_stream(self, batch_id: int) -> bool:
        """Return whether the stream now at ``batch_id`` wrote, and has therefore seen, every row in the table."""
        return self._current().continues_with(batch_id)

    def read(self, partitions: PartitionFilter = None) -> DataFrame:
        """Read the current rows, pruning to ``partitions`` before listing files. Empty before the first write."""
        return self._read(self._pruned(self.paths(), partitions))

    def paths(self) -> Sequence[str]:
        """Return the data paths in the current manifest."""
        return self._current().paths

    def adopt(self, *paths: str) -> None:
        """Initialize the table from Parquet files or flat directories, without copying or ever modifying them."""
        self._publish(
            self._current().after(None),
            [Folder(self.spark, path).address for path in paths],
        )

    def replace(
        self, df: DataFrame, arranged: bool = False, rows_per_file: int | None = None
    ) -> None:
        """Overwrite data and schema. Set ``arranged`` to skip the shuffle if ``df`` is already clustered by partition."""
        self._publish(
            self._current().after(None),
            self._write(self._laid_out(df, arranged), rows_per_file),
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        manifest = self._current()
        if not manifest.includes(batch_id):
            self._publish(
                manifest.after(batch_id),
                [*manifest.paths, *self._write(self._laid_out(df))],
            )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, which must have one row per key, replacing all matching rows. Key matching is null-safe."""
        if self.exists():
            incoming = Lookup(df, keys, within=self.spec.partitions_of(keys))
            self.replace_keys(incoming, incoming.rows, incoming.measured.within)
        else:
            self.replace(df)

    def replace_keys(
        self,
        delete_keys: Lookup,
        df: DataFrame,
        partitions: PartitionFilter = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically delete the rows matching ``delete_keys``, which must all be in ``partitions``, and insert ``df``.

        The key columns are scanned to find the affected files, and only those files are rewritten.
        """
        manifest = self._current()
        if manifest.includes(batch_id):
            return
        output_df = self._laid_out(df)
        affected_files, retained_df = self._locate(
            delete_keys, self._pruned(manifest.paths, partitions)
        )
        if affected_files:
            # A union runs in its left side's session. A stateful stream's session would not split a large partition.
            output_df = retained_df.union(output_df)
        self._publish(
            manifest.after(batch_id),
            [
                *self._without_files(manifest.paths, affected_files),
                *self._write(output_df),
            ],
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> Compaction:
        """Merge small files in each partition up to ``target_bytes``, committing only if the rows are unchanged."""
        manifest = self._current()
        file_sizes = self._file_sizes(manifest.paths)
        file_groups = self._merges(file_sizes, target_bytes)
        input_files = [file for files in file_groups for file in files]
        unchanged_paths = self._without_files(manifest.paths, input_files)
        compacted_paths = run_in_parallel(
            self.spark, *(partial(self._write_merged, files) for files in file_groups)
        )

        rows_before, rows_after, rows_changed = compare_rows(
            self._read(input_files), self._read(compacted_paths)
        )
        if rows_changed:
            raise RuntimeError(
                f"Compaction would change {rows_changed} rows of {self.spec.name}; nothing was done."
            )
        if file_groups:
            self._publish(manifest, [*unchanged_paths, *compacted_paths])
        uncompacted_count = self._read(unchanged_paths).count()
        return Compaction(
            rows_before=uncompacted_count + rows_before,
            rows_after=uncompacted_count + rows_after,
            rows_changed=rows_changed,
            files_before=len(file_sizes),
            files_after=len(file_sizes)
            - len(input_files)
            + len(self._files(compacted_paths)),
        )

    def superseded_paths(self) -> list[str]:
        """Return table-owned directories and files that hold no current rows, for a retention job to delete."""
        current_paths = self.paths()
        top_level_paths = (
            f"{self.location}/{name}"
            for name in Folder(self.spark, self.location).entries()
        )
        candidate_dirs = _exclude_paths(
            (
                folder
                for path in top_level_paths
                for folder in self._partitions_in(path) or [path]
            ),
            current_paths,
        )
        partly_used_dirs = sorted(
            {posixpath.dirname(path) for path in current_paths}.intersection(
                candidate_dirs
            )
        )
        return [
            *_exclude_paths(candidate_dirs, partly_used_dirs),
            *_exclude_paths(self._files(partly_used_dirs), current_paths),
        ]

    def register(self) -> None:
        """Create or replace the catalog view over the current paths, with table and column comments."""
        if self.name is None:
            return
        columns = ", ".join(
            f"`{field.name}` COMMENT {sql_string_literal(field.comment)}"
            for field in self.spec.fields
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} ({columns}) COMMENT {sql_string_literal(self.spec.comment)} "
            f"AS {self._select_from(self.paths())}"
        )

    def _select_from(self, paths: Sequence[str]) -> str:
        if not paths:
            null_columns = ", ".join(
                f"CAST(NULL AS {field.type}) AS `{field.name}`"
                for field in self.spec.fields
            )
            return f"SELECT {null_columns} WHERE false"
        prefix = f"{self.location}/"
        sources = [path for path in paths if not path.startswith(prefix)]
        if relative_paths := [
            path.removeprefix(prefix) for path in _exclude_paths(paths, sources)
        ]:
            sources.append(prefix + "{" + ",".join(relative_paths) + "}")
        columns = ", ".join(f"`{name}`" for name in self.spec.columns)
        return " UNION ALL ".join(
            f"SELECT {columns} FROM parquet.`{source}`" for source in sources
        )

    def _current(self) -> _Edition:
        """Load the latest manifest. Versions are consecutive, so an exponential search finds it in a few probes."""
        version, step = 0, 1
        while step:
            found = self._editions.holds(_manifest_file_name(version + step))
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        if not version:
            return _Edition()
        return _Edition(
            *json.loads(self._editions.read_text(_manifest_file_name(version))).values()
        )

    def _publish(self, previous: _Edition, paths: Sequence[str]) -> None:
        manifest = previous._replace(number=previous.number + 1, paths=paths)
        self._editions.add_text(
            _manifest_file_name(manifest.number), json.dumps(manifest._asdict())
        )
        self.register()

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.spec.schema).parquet(*paths)

    def _laid_out(self, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Cast ``df`` to the table schema and, if the table is partitioned, cluster it by partition."""
        df = df.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type, _ in self.spec.fields
            )
        )
        if not (partitioning := self.spec.partitioning):
            return df
        with_partition_df = df.withColumn(partitioning.name, partitioning.value)
        # Adaptive query execution splits large partitions across tasks and coalesces small ones.
        return (
            with_partition_df
            if arranged
            else with_partition_df.hint("rebalance", partitioning.name)
        )

    def _write(self, df: DataFrame, rows_per_file: int | None = None) -> list[str]:
        path = f"{self.location}/{uuid.uuid4().hex}"
        partition_cols = _exclude_paths(df.columns, self.spec.columns)
        writer = (
            df.write.option("maxRecordsPerFile", rows_per_file)
            if rows_per_file
            else df.write
        )
        writer.parquet(path, partitionBy=partition_cols or None)
        return self._partitions_in(path) if partition_cols else [path]

    def _partitions_in(self, path: str) -> list[str]:
        return [
            f"{path}/{name}"
            for name in Folder(self.spark, path).entries()
            if "=" in name
        ]

    def _partition_of(self, path: str) -> int | None:
        """Parse the partition value from ``path``. Return None if it has none, as may be the case for imported files."""
        match = self.spec.partitioning and re.search(
            rf"/{self.spec.partitioning.name}=(-?\d+)(/[^/]+)?$", path
        )
        return int(match[1]) if match else None

    def _pruned(
        self, paths: Sequence[str], partitions: PartitionFilter
    ) -> Sequence[str]:
        if partitions is None:
            return paths
        return [
            path
            for path in paths
            if (partition := self._partition_of(path)) is None
            or partition in partitions
        ]

    def _locate(
        self, delete_keys: Lookup, paths: Sequence[str]
    ) -> tuple[list[str], DataFrame | None]:
        """Return the files that contain any of ``delete_keys``, and their remaining rows prepared for writing.

        If the keys are too large to broadcast, they are joined against the stored key columns only. A much smaller
        bitmap of matching row indexes per file is broadcast instead, which avoids shuffling the retained rows.
        """
        if not paths or not delete_keys.count:
            return [], None
        matched_df = delete_keys.matching(
            self._read(paths).select(
                *delete_keys.keys, *map(F.expr, _ROW_LOCATION_EXPRS)
            )
        )
        if delete_keys.keys_are_broadcast:
            files = sorted(
                map(
                    _to_hadoop_path,
                    measure(matched_df, files=F.collect_set("_file")).files,
                )
            )
            return files, self._laid_out(
                delete_keys.missing(self._read(files)), arranged=True
            )
        row_mask = bitmap_mask("_row")
        deletion_vectors = Lookup(
            row_mask.bitmap(matched_df, per=["_file"]),
            ["_file", "_block"],
            files=F.collect_set("_file"),
        )
        files = sorted(map(_to_hadoop_path, deletion_vectors.measured.files))
        if not files:
            return [], None
        existing_df = (
            self._read(files)
            .selectExpr("*", *_ROW_LOCATION_EXPRS)
            .select("*", row_mask.block)
        )
        return files, self._laid_out(
            deletion_vectors.attach(existing_df, "left").filter(~row_mask.are_set),
            deletion_vectors.rows_are_broadcast,
        )

    def _files(self, paths: Sequence[str]) -> list[str]:
        return (
            sorted(map(_to_hadoop_path, self._read(paths).inputFiles()))
            if paths
            else []
        )

    def _without_files(self, paths: Sequence[str], files: Sequence[str]) -> list[str]:
        """Exclude ``files`` from ``paths``, expanding each affected directory into its remaining files."""
        affected_dirs = sorted(
            {posixpath.dirname(file) for file in files}.intersection(paths)
        )
        expanded_paths = [
            *_exclude_paths(paths, affected_dirs),
            *self._files(affected_dirs),
        ]
        if nested_files := _exclude_paths(files, expanded_paths):
            raise RuntimeError(
                f"{self.spec.name} has data files in nested folders: {nested_files}"
            )
        return _exclude_paths(expanded_paths, files)

    def _file_sizes(self, paths: Sequence[str]) -> dict[str, int]:
        """Return file sizes in bytes from Spark's file listing, without opening the files."""
        return dict(
            self.spark.read.load(list(paths), "binaryFile")
            .select("path", "length")
            .collect()
        )

    def _merges(
        self, file_sizes: Mapping[str, int], target_bytes: int
    ) -> list[list[str]]:
        """Bin-pack each partition's files up to ``target_bytes``, smallest first, and return groups of two or more."""
        groups, remaining_bytes = defaultdict(list), {}
        for file in sorted(file_sizes, key=file_sizes.get):
            partition = self._partition_of(file)
            if file_sizes[file] > remaining_bytes.get(partition, -1):
                groups[partition].append([])
                remaining_bytes[partition] = target_bytes
            groups[partition][-1].append(file)
            remaining_bytes[partition] -= file_sizes[file]
        return [
            files
            for partition_groups in groups.values()
            for files in partition_groups
            if len(files) > 1
        ]

    def _write_merged(self, files: Sequence[str]) -> str:
        """Coalesce ``files`` into one in a single task, with no shuffle or sort. Unpartitioned data stays unpartitioned."""
        path = f"{self.location}/{uuid.uuid4().hex}"
        if (partition := self._partition_of(files[0])) is not None:
            path += f"/{self.spec.partitioning.name}={partition}"
        self._read(files).coalesce(1).write.parquet(path)
        return path


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _to_hadoop_path(uri: str) -> str:
    """Convert a file URI to Hadoop's path format."""
    return re.sub(r"^([^:/]+):///", r"\1:/", unquote(uri))


def _manifest_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _exclude_paths(paths: Iterable[str], excluded: Iterable[str]) -> list[str]:
    excluded = set(excluded)
    return [path for path in paths if path not in excluded]
