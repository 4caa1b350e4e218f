"""Shared test helpers."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def open_duckdb(folder: str | Path):
    """Open an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the occurrence count of each row, keyed by row tuple."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    assert to_multiset(df) == Counter(expected)


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that column names, column order, types and rows (including duplicates) match DuckDB."""
    actual = df.toArrow()
    expected = open_duckdb(folder).sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (list(unexpected)[:3], list(missing)[:3]) == ([], [])


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [
        row_count
        for _, row_count in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def with_failing_task(df: DataFrame) -> DataFrame:
    """Append a partition to ``df`` whose task fails with a simulated 'disk full' error."""
    failure = F.raise_error(F.concat(F.lit("disk full "), F.col("id")))
    failing_columns = [
        failure.cast(field.dataType).alias(field.name) for field in df.schema
    ]
    return df.union(
        df.sparkSession.range(0, 1, numPartitions=1).select(failing_columns)
    )


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
