"""Sort and rank rows without moving them all to a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmirror.storage.workspace import materialize


def desc_with_tiebreakers(measure: str, *tiebreakers: str) -> list[Column]:
    """Return the report sort order: ``measure`` desc, then ``tiebreakers`` asc, all nulls last."""
    return [F.desc_nulls_last(measure), *map(F.asc_nulls_last, tiebreakers)]


def top_rows(df: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a ``position``. Each task emits only its local top-k."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).withColumn("position", position)


def with_position(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add a consecutive, 1-based ``position`` column. ``order`` must not produce ties.

    Each partition of a distributed sort numbers its own rows. Only the partition sizes are moved
    to a single task, to compute each partition's offset.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    sizes = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last")
    )
    last_position = F.sum("size").over(Window.orderBy("_range"))
    # Safe to broadcast: one row per sort partition, regardless of the input size.
    offsets = F.broadcast(
        sizes.select("_range", (last_position - F.col("last")).alias("_shift"))
    )
    numbered = sorted_df.join(offsets, "_range").withColumn(
        "position", F.expr("_serial + _shift")
    )
    return numbered.drop("_range", "_serial", "_shift")
