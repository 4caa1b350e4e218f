"""Detect drift between two tables using checksums, without shuffling their rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmirror.functions.names import columns
from shopmirror.operators.schema import require_comparable, union_extracts


def detect_drift(source: DataFrame, target: DataFrame, group_col: Column) -> DataFrame:
    """Return ``source_count``, ``target_count`` and a ``drifted`` flag per ``group_col`` value.

    Only 64-bit checksums are shuffled, so this costs one scan of each side. There are no false
    positives, and false negatives occur only on a checksum collision.
    """
    require_comparable(source)
    is_source = F.col("_side") == "source"
    row_hash = _row_hash(source)
    return (
        union_extracts({"source": source, "target": target}, origin="_side")
        .groupBy(group_col)
        .agg(
            F.count_if(is_source).alias("source_count"),
            F.count_if(~is_source).alias("target_count"),
            (F.sum(F.when(is_source, row_hash).otherwise(-row_hash)) != 0).alias(
                "drifted"
            ),
        )
    )


def _row_hash(df: DataFrame) -> Column:
    """Return a row hash, cast to decimal so it can be summed without overflow.

    ``xxhash64`` skips nulls, so a null indicator for each column is hashed as well.
    """
    cols = columns(sorted(df.columns))
    return F.xxhash64(*cols, *[col.isNull() for col in cols]).cast("decimal(28,0)")
