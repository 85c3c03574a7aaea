"""Storage layout for a deployment's tables, landing folder and reports."""

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closemark.layers.tables import PROCESSING_TIMESTAMP_COLUMNS, PUBLISHED_TABLES
from closemark.session import count_rows, run_in_parallel, create_local_df
from closemark.sources.folders import Folder
from closemark.sources.tables import StoredTable, TableSpec, sql_string_literal

DEFAULT_CATALOG = "workspace"
LAYERS = ("bronze", "silver", "gold", "audit")

# Report and state tables are stored like the others, but are not registered in the catalog.
REPORTS = "reports"
STATE = "state"

_INVENTORY_SCHEMA = (
    "layer string, table_name string, row_count bigint, column_count int, commented_columns int, "
    "table_comment string"
)


class Deployment:
    """The tables of ``catalog``, stored under ``root``.

    Spark's built-in catalog has a single level of schemas, so the layers are registered as
    ``<catalog>_bronze`` and so on. ``schema_prefix`` overrides the catalog prefix, which lets several copies
    of one deployment coexist.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog: str = DEFAULT_CATALOG,
        schema_prefix: str | None = None,
    ):
        self.spark = spark
        self.catalog = catalog
        self.schema_prefix = schema_prefix or catalog
        for name in (self.catalog, self.schema_prefix):
            if not re.fullmatch(r"\w+", name, re.ASCII):
                raise ValueError(
                    f"{name!r} may only hold letters, digits and underscores."
                )
        self.root = root
        self.folder = f"{root.rstrip('/')}/{catalog}"
        self.landing_folder = f"{self.folder}/landing"

    def set_up(self) -> "Deployment":
        """Create the schemas and landing folder if needed, and register existing tables in the catalog."""
        for layer in LAYERS:
            location = sql_string_literal(
                Folder(self.spark, f"{self.folder}/{layer}").address
            )
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.schema_prefix}_{layer} LOCATION {location}"
            )
        Folder(self.spark, self.landing_folder).create()
        run_in_parallel(
            self.spark,
            *(
                table.register
                for table in map(self.table, PUBLISHED_TABLES)
                if table.exists()
            ),
        )
        return self

    def name_of(self, spec: TableSpec) -> str:
        return f"{self.schema_prefix}_{spec.layer}.{spec.name}"

    def table(self, spec: TableSpec) -> StoredTable:
        qualified_name = self.name_of(spec) if spec.layer in LAYERS else None
        return StoredTable(
            self.spark, spec, f"{self.folder}/{spec.layer}/{spec.name}", qualified_name
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a published table from the catalog, dropping its processing timestamp. Raise if it does not exist."""
        return self.spark.table(self.name_of(spec)).drop(*PROCESSING_TIMESTAMP_COLUMNS)

    def count(self, *specs: TableSpec, **extra_dfs: DataFrame) -> dict[str, int]:
        """Return row counts by name for the given tables and ``extra_dfs``. Table counts come from Parquet footers."""
        return count_rows(
            **{spec.name: self.table(spec).read() for spec in specs}, **extra_dfs
        )

    def overwrite(
        self,
        spec: TableSpec,
        df: DataFrame,
        processed_at: datetime,
        arranged: bool = False,
    ) -> None:
        """Overwrite a table with ``df``, adding the processing timestamp."""
        self.table(spec).replace(
            with_processing_timestamp(df, spec, processed_at), arranged
        )

    def progress_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which must be kept with the tables that the stream wrote."""
        return f"{self.folder}/progress/{stream_name}"

    def superseded_paths(self) -> list[str]:
        """List paths no longer used by any table, report or stream. Deleting them is left to the operator."""
        stored_specs = [
            TableSpec(layer, name, comment="", fields=())
            for layer in (*LAYERS, REPORTS, STATE)
            for name in Folder(self.spark, f"{self.folder}/{layer}").entries()
        ]
        return [
            path
            for spec in stored_specs
            for path in self.table(spec).superseded_paths()
        ]

    def inventory(self) -> DataFrame:
        """Return the size and comment coverage of each published table, as reported by the catalog."""

        def describe_table(spec: TableSpec) -> dict:
            qualified_name = self.name_of(spec)
            df = self.spark.table(qualified_name)
            return {
                "layer": spec.layer,
                "table_name": spec.name,
                "row_count": df.count(),
                "column_count": len(df.columns),
                "commented_columns": sum(
                    bool(field.metadata.get("comment")) for field in df.schema
                ),
                "table_comment": self.spark.catalog.getTable(
                    qualified_name
                ).description,
            }

        summaries = run_in_parallel(
            self.spark,
            *(lambda spec=spec: describe_table(spec) for spec in PUBLISHED_TABLES),
        )
        return create_local_df(self.spark, summaries, _INVENTORY_SCHEMA)


def with_processing_timestamp(
    df: DataFrame, spec: TableSpec, processed_at: datetime
) -> DataFrame:
    """Add the processing timestamp column to ``df`` if the table's schema has one."""
    return df.withColumns(
        {
            name: F.lit(processed_at)
            for name in spec.columns
            if name in PROCESSING_TIMESTAMP_COLUMNS
        }
    )
