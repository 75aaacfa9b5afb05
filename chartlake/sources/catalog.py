"""Logical names for job inputs and outputs, so that jobs do not hard-code locations."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from chartlake.sources.bronze import BronzeTable, is_bronze_table
from chartlake.sources.paths import FILE_STREAM_OPTIONS, matching_paths, move
from chartlake.sources.tables import Table, is_table

SOURCE_SETTING = "spark.chartlake.source."

SCHEMAS = {
    "bundles": """bundle_id bigint, source_file string, modified_at timestamp, loaded_at timestamp,
        json_string string""",
    "landing_files": """upload_id bigint, stage string, file_name string, modified_at timestamp,
        uploaded_at timestamp, content binary""",
    "session_statements": """statement_id bigint, session_id bigint, issued_at timestamp,
        kind string, role_name string, patient_id string""",
    "account_allowlists": "account_id bigint, fetched_at timestamp, allowlist string",
    "policy_statements": """policy_statement_id bigint, issued_at timestamp, policy_name string,
        create_mode string, allowed_roles array<string>, replacement string""",
    "policy_bindings": """binding_id bigint, bound_at timestamp, view_name string,
        column_name string, policy_name string""",
}


@dataclass(frozen=True)
class Sources:
    """Resolves logical source names to DataFrames.

    A source defaults to ``<folder>/<name>.parquet``. Either ``locations`` or the session setting
    ``spark.chartlake.source.<name>`` can override this with a Parquet path, the path of a stored
    table, or (if it contains no slash) the name of a table in Spark's catalog.
    """

    spark: SparkSession
    folder: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)

    def location(self, name: str) -> str:
        """Resolve a logical name to a path or catalog table name."""
        if name not in SCHEMAS:
            raise ValueError(
                f"unknown source {name!r}; the sources are {sorted(SCHEMAS)}"
            )
        if location := self.locations.get(name) or self.spark.conf.get(
            SOURCE_SETTING + name, None
        ):
            return location.rstrip("/")
        if self.folder is None:
            raise ValueError(f"no location is configured for the source {name!r}")
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a source without repartitioning it."""
        location = self.location(name)
        if "/" not in location:
            return self.spark.table(location)
        if is_table(self.spark, location):
            if is_bronze_table(self.spark, location):
                return BronzeTable(self.spark, location).documents()
            return Table(self.spark, location, SCHEMAS[name]).read()
        return self.spark.read.schema(SCHEMAS[name]).parquet(location)

    def stream(self, name: str) -> DataFrame:
        """Read a source as a stream of appended rows."""
        location = self.location(name)
        reader = self.spark.readStream.options(**FILE_STREAM_OPTIONS)
        if "/" not in location:
            return reader.table(location)
        if is_table(self.spark, location):
            if is_bronze_table(self.spark, location):
                return BronzeTable(self.spark, location).stream()
            return Table(self.spark, location, SCHEMAS[name]).stream()
        # File streams require a directory or a glob; this glob also matches a single file.
        parent, basename = location.rsplit("/", 1)
        return reader.schema(SCHEMAS[name]).parquet(f"{parent}/{{{basename}}}")


def read_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``bundles`` source from a folder. Most jobs need no other input."""
    return Sources(spark, folder).read("bundles")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view of ``df`` and return the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_folder(df: DataFrame, path: str, archive_path: str) -> DataFrame:
    """Publish ``df`` at ``path`` as a plain Parquet folder that any reporting tool can read.

    Data is written to a staging folder first. Any existing output is moved under ``archive_path``.
    """
    spark = df.sparkSession
    run_prefix = f"{archive_path}/{uuid.uuid4().hex}"
    df.write.parquet(f"{run_prefix}-new")
    if matching_paths(spark, path):
        move(spark, path, f"{run_prefix}-replaced")
    move(spark, f"{run_prefix}-new", path)
    return spark.read.schema(df.schema).parquet(path)


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` to ``path``, point the external table ``name`` at it, and return the table."""
    spark = df.sparkSession
    spark.catalog.dropTempView(name)
    table_exists = spark.catalog.tableExists(name)
    if table_exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is a managed table or a view, which publishing does not replace"
        )

    table = Table(spark, path)
    stored = table.replace(df)
    sql_params = {"name": name, "location": table.commits()[-1].path}
    if table_exists and spark.table(name).dtypes == stored.dtypes:
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :location", sql_params)
    else:
        # Dropping an external table does not delete its data files.
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", sql_params)
        spark.catalog.createTable(
            name, sql_params["location"], "parquet", stored.schema
        )
    return spark.table(name)
