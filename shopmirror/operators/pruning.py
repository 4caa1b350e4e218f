"""Prune the scan of a large table before a join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmirror.functions.names import quoted_col


def prune_by_key_range(df: DataFrame, other: DataFrame, join_key: str) -> DataFrame:
    """Filter ``df`` to the join key range of ``other``, which is computed eagerly.

    No row that an inner join would keep is lost. The filter is pushed down to the scan, so when
    keys increase over time, joining with one period skips the files of other periods.
    """
    min_key, max_key = other.agg(
        F.min(quoted_col(join_key)), F.max(quoted_col(join_key))
    ).first()
    return df.filter(quoted_col(join_key).between(min_key, max_key))
