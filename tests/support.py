"""Shared test helpers, including DuckDB execution of SQL definitions and table comparison."""

import math
import os
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lapsewatch.operators.joins import BROADCAST_LIMIT_KEY
from lapsewatch.operators.reshape import create_small_dataframe
from lapsewatch.schemas import TABLE_SCHEMAS

# Disable broadcast joins and partition coalescing. DST must not affect timezone-naive timestamps.
CLUSTER_LIKE_CONF = {
    BROADCAST_LIMIT_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/Santiago",
}


@contextmanager
def configured(spark, overrides: dict[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def evaluate_column_function(
    spark, function, inputs: list, data_type: str = "string"
) -> list:
    """Apply a column function to each input value and return the results."""
    df = create_small_dataframe(
        spark, [(value,) for value in inputs], f"value {data_type}"
    )
    return [result for (result,) in df.select(function(df["value"])).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def unpack_files(files_df: DataFrame, output_dir: Path) -> Path:
    """Write each (file name, content) row as a file in a new directory."""
    output_dir.mkdir()
    for name, content in files_df.collect():
        (output_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return output_dir


def capped_edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings, capped at 2."""
    if a == b:
        return 0
    prefix_length = len(os.path.commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return 1 if a[1:] in (b, b[1:]) or a == b[1:] else 2


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_sql(statement: str, data_dir) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        floats = [value for value, is_float in zip(row, float_mask) if is_float]
        return non_floats, ["" if value is None else f"{value:.6g}" for value in floats]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    actual_cols, expected_cols = (
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    )
    assert (
        actual_cols == expected_cols
    ), f"columns differ: {set(actual_cols) ^ set(expected_cols) or (actual_cols, expected_cols)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_equal, left, right)), f"got {left}, expected {right}"
