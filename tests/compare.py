"""Helpers for comparing job output with reference results from DuckDB or plain Python."""

import tempfile
from collections import Counter
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from chartlake.plans import sql
from chartlake.sources.catalog import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with tempfile.TemporaryDirectory() as spill_dir:
        settings = {"memory_limit": "4GB", "temp_directory": spill_dir}
        with duckdb.connect(config=settings) as connection:
            for name in SCHEMAS:
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
            return connection.sql(statement).to_arrow_table()


def run_job_sql(job_name: str, data_dir: str) -> list[tuple]:
    """Run the job's SQL statement in DuckDB and return its rows."""
    return to_tuples(run_sql(sql.load_statements()[job_name], data_dir))


def run_query(query: str, data_dir: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows."""
    return to_tuples(run_sql(sql.with_shared_ctes(query), data_dir))


def read_source_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, an Arrow table or any iterable of rows to a list of tuples."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to 12 significant digits."""
    actual, expected = (
        Counter(map(_normalize_value, to_tuples(rows))) for rows in (actual, expected)
    )
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert not extra and not missing, (
        f"{len(extra)} surplus rows, such as {extra[:4]}; "
        f"{len(missing)} missing rows, such as {missing[:4]}"
    )


def _normalize_value(value):
    if isinstance(value, float):
        # A mean of short decimals can fall exactly on a rounding tie, making the result depend on
        # summation order. The factor shifts such values off the tie without reducing precision.
        return float(f"{value * (1 + 2**-45):.12g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, dict):
        value = list(value.items())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )
