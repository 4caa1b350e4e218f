"""Stream deduplication and state store configuration."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SALT_BUCKETS = 256
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each micro-batch's changelog instead of the state store's files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, however far apart the duplicates arrive.

    A first pass is salted by input partition, so a hot key doesn't send all its duplicates to one
    task. There is no watermark, so state is never evicted.
    """
    salted_df = df.withColumn("_salt", F.spark_partition_id() % _SALT_BUCKETS)
    return salted_df.dropDuplicates([key, "_salt"]).dropDuplicates([key]).drop("_salt")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of the on-heap state store for streams started in the block.

    Settings already configured on the session are not overridden.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
