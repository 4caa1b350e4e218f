"""Table sources, which map table names to DataFrames."""

from os import PathLike
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shopmirror.errors import SourceError


class Tables(Protocol):
    """A ``ParquetFolder``, ``JdbcTables``, a ``SnapshotStore`` or a plain dict of DataFrames."""

    def __getitem__(self, table: str, /) -> DataFrame:
        """Return a DataFrame for the table's current state."""


Source = Tables | str | PathLike


class ParquetFolder:
    """Tables stored as ``<folder>/<table>.parquet``, each a file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str | PathLike):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def __getitem__(self, table: str) -> DataFrame:
        """Read the table, inferring the schema from its Parquet files."""
        try:
            return self._spark.read.parquet(self.path(table))
        except AnalysisException as error:
            raise SourceError(f"Cannot read {table}: {error}") from error

    def path(self, table: str) -> str:
        """Return the path to the table's Parquet data."""
        return f"{self._folder}/{table}.parquet"


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Wrap a path in a ``ParquetFolder``; return any other source unchanged."""
    return (
        ParquetFolder(spark, source) if isinstance(source, str | PathLike) else source
    )
