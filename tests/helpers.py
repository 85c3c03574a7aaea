"""Test helpers for comparing results, querying a data directory with DuckDB, and injecting job failures."""

import io
import math
import zipfile
from contextlib import contextmanager, suppress
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from closemark import cross_check
from closemark.layers import tables as published
from closemark.session import BROADCAST_LIMIT_BYTES, HOT_KEY_MIN_ROWS
from closemark.sources.schemas import INPUT_TABLE_SCHEMAS
from closemark.sources.tables import StoredTable

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_BYTES.key: "0",
    HOT_KEY_MIN_ROWS.key: "2",
}
LAYER_RESULTS = {
    published.SILVER_PRICES: "silver_prices",
    published.SILVER_QUARANTINE: "silver_trades_quarantine",
    published.SILVER_TRADES: "silver_trades_clean",
    published.GOLD_PNL: "gold_trade_pnl",
    published.GOLD_POSITIONS: "gold_positions",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class SimulatedFailure(Exception):
    """Raised to simulate a job crashing mid-run."""


@contextmanager
def stop_before_publishing(spec):
    """Fail writes to the given table after the files are written but before they are visible to readers."""
    original_publish = StoredTable._publish

    def fail_before_publish(table, *args):
        if table.spec == spec:
            raise SimulatedFailure("stopped on purpose")
        original_publish(table, *args)

    with mock.patch.object(StoredTable, "_publish", fail_before_publish), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


@contextmanager
def stop_after_publishing(spec):
    """Fail a job after its write to the given table is visible to readers but before it records any progress."""
    original_publish = StoredTable._publish

    def fail_after_publish(table, *args):
        original_publish(table, *args)
        if table.spec == spec:
            raise SimulatedFailure("stopped on purpose")

    with mock.patch.object(StoredTable, "_publish", fail_after_publish), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


@contextmanager
def paths_read():
    """Capture the stored-table directories and files that a job lists or reads."""
    original_read = StoredTable._read
    captured_paths = set()
    with mock.patch.object(
        StoredTable,
        "_read",
        lambda table, paths: captured_paths.update(paths)
        or original_read(table, paths),
    ):
        yield captured_paths


def run_sql(data_dir, sql, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL against a data directory, with ``tables`` adding to or overriding its input tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name, arrow_table in tables.items():
            connection.register(name, arrow_table)
        for table in INPUT_TABLE_SCHEMAS.keys() - tables.keys():
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir, name, **tables: pa.Table) -> pa.Table:
    """Run the reference SQL query for the named result."""
    return run_sql(data_dir, cross_check.build_sql_statement(name), **tables)


def extract_archive_bars(data_dir) -> pa.Table:
    """Extract price bars from the readable archives by unzipping them and parsing their members in SQL."""
    members = []
    for name, content, _ in collect_rows(
        run_sql(data_dir, "SELECT * FROM bulk_archives")
    ):
        with suppress(zipfile.BadZipFile), zipfile.ZipFile(
            io.BytesIO(content)
        ) as archive:
            txt_paths = [path for path in archive.namelist() if path.endswith(".txt")]
            members += [(name, path, archive.read(path).decode()) for path in txt_paths]
    names, paths, texts = zip(*members)
    files = pa.table(
        {"file_path": [f"{i}.txt" for i in range(len(texts))], "content": texts}
    )
    bars = run_reference_sql(data_dir, "bulk_tree_load", bulk_files=files)
    member_indices = [
        int(path.removesuffix(".txt")) for path in bars["_source_file"].to_pylist()
    ]
    bars_with_archive = bars.drop_columns("_source_file").append_column(
        "archive_name", pa.array(names).take(member_indices)
    )
    return bars_with_archive.append_column(
        "member_path", pa.array(paths).take(member_indices)
    )


def collect_rows(result) -> list[tuple]:
    """Collect rows as tuples in their original order, with timezone-aware timestamps."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def collect_records(result: DataFrame) -> list[dict]:
    return result.toArrow().to_pylist()


def assert_same_rows(actual, expected, absolute=1e-9):
    """Assert that rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _is_close(*pair, absolute) for pair in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_layers_match_sql(deployment, data_dir, **bronze: pa.Table):
    """Assert that the bronze tables match the inputs and the silver and gold tables match the reference SQL."""
    for spec in (published.BRONZE_PRICES, published.BRONZE_TRADES):
        assert_same_rows(
            deployment.read(spec),
            run_sql(data_dir, f"SELECT * FROM {spec.name}", **bronze),
        )
    for spec, name in LAYER_RESULTS.items():
        assert_same_rows(
            deployment.read(spec), run_reference_sql(data_dir, name, **bronze)
        )


def get_executed_plan(result: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_rows(result: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return records_written + sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    result.collect()
    return count_shuffle_records(result._jdf.queryExecution().executedPlan())


@contextmanager
def frames_written():
    """Capture the DataFrames that a job writes as Parquet."""
    original_write = DataFrameWriter.parquet
    captured_dfs = []

    def capture_and_write(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield captured_dfs


def _sort_key(row):
    non_float_keys = [
        repr(value) if isinstance(value, str) else str(value)
        for value in row
        if not isinstance(value, float)
    ]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return non_float_keys, [value is None for value in row], float_keys


def _is_close(actual, expected, absolute):
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=absolute) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
