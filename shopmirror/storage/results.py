"""Result tables that each run overwrites, stored as Delta (the default) or Parquet."""

import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession

from shopmirror.errors import ConfigurationError
from shopmirror.storage.snapshots import Snapshot

DELTA = "delta"
PARQUET = "parquet"
RESULT_FORMATS = (DELTA, PARQUET)
FORMAT_VARIABLE = "SHOPMIRROR_RESULT_FORMAT"


def require_format(spark: SparkSession, result_format: str | None = None) -> str:
    """Resolve the format from the argument or ``$SHOPMIRROR_RESULT_FORMAT``, defaulting to Delta.

    Raises if the format is unknown or its connector is unavailable.
    """
    result_format = result_format or os.environ.get(FORMAT_VARIABLE) or DELTA
    if result_format not in RESULT_FORMATS:
        raise ValueError(
            f"Unknown result format {result_format!r}; choose from {RESULT_FORMATS}"
        )
    if result_format == DELTA and not _has_connector(spark, DELTA):
        raise ConfigurationError(
            "The Delta connector is not on Spark's class path. Add the io.delta:delta-spark "
            "package to the session, or ask for result_format='parquet'."
        )
    return result_format


def write_result(
    df: DataFrame, path: str, result_format: str | None = None
) -> DataFrame:
    """Overwrite the result table at ``path`` and read it back.

    In both formats a failed write leaves the previous result readable.
    """
    spark = df.sparkSession
    if require_format(spark, result_format) == PARQUET:
        return Snapshot(spark, path).replace(df)
    df.write.save(str(path), format=DELTA, mode="overwrite", overwriteSchema=True)
    return read_result(spark, path, DELTA)


def write_sorted_result(
    df: DataFrame, order: list[Column], path: str, result_format: str | None = None
) -> DataFrame:
    """Like ``write_result``, but sort each file and the returned DataFrame by ``order``."""
    return write_result(df.sortWithinPartitions(order), path, result_format).orderBy(
        order
    )


def read_result(
    spark: SparkSession, path: str, result_format: str | None = None
) -> DataFrame:
    """Read the result table at ``path``."""
    if require_format(spark, result_format) == PARQUET:
        return Snapshot(spark, path).read()
    return spark.read.load(str(path), format=DELTA)


def _has_connector(spark: SparkSession, format_name: str) -> bool:
    """Detect a connector by loading without a path; if installed, it reports the missing path."""
    try:
        spark.read.format(format_name).load()
    except (Py4JJavaError, PySparkException) as error:
        return "DATA_SOURCE_NOT_FOUND" not in str(error)
    return True
