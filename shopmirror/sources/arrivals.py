"""Structured Streaming source for incoming Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from shopmirror.storage import files

FILES_PER_BATCH = 1000


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from ``path``, which may be a folder or a single file."""
    if files.is_file(spark, path):
        # The file source accepts only folders and globs, so convert the file name to a glob.
        folder, _, filename = path.rpartition("/")
        path = f"{folder}/{{{filename}}}"
    # By default Spark ignores files more than a week older than the newest one it has seen.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(path)
