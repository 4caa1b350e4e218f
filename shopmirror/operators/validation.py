"""Primary key and referential integrity checks that the source database does not enforce."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmirror.functions.names import quoted_col, columns
from shopmirror.operators.schema import require_keys
from shopmirror.operators.skew import null_safe_join
from shopmirror.storage.workspace import materialize

LOADED = "loaded"
CONFLICT = "conflict"
NO_KEY = "no_key"


def validate_row_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return each distinct row with its number of ``copies`` and a key validation ``verdict``.

    The verdict is 'no_key' if any key column is null, 'conflict' if another distinct row has the
    same key, and 'loaded' otherwise. Loaded rows have unique keys. ``df`` is read once, eagerly.
    """
    require_keys(df, keys)
    has_key = reduce(and_, [key.isNotNull() for key in columns(keys)])
    deduped = materialize(
        df.groupBy(columns(df.columns)).agg(F.count("*").alias("copies"))
    )
    key_counts = deduped.groupBy(columns(keys)).agg(F.count("*").alias("_versions"))
    conflicts = materialize(key_counts.filter(F.col("_versions") > 1))
    status = (
        F.when(~has_key, NO_KEY)
        .when(F.col("_versions") > 1, CONFLICT)
        .otherwise(LOADED)
    )
    labelled = null_safe_join(deduped, conflicts, keys, "left").withColumn(
        "verdict", status
    )
    return labelled.drop("_versions")


def count_orphans(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return one row counting child rows, null foreign keys, orphans and distinct missing keys."""
    fk_counts = child.groupBy(quoted_col(foreign_key).alias("value")).agg(
        F.count("*").alias("uses")
    )
    parent_keys = parent.select(quoted_col(parent_key).alias("known")).distinct()
    is_null = F.col("value").isNull()
    is_orphan = ~is_null & F.col("known").isNull()
    return (
        fk_counts.join(parent_keys, F.col("value") == F.col("known"), "left")
        .agg(
            F.sum("uses").alias("row_count"),
            F.sum(F.when(is_null, F.col("uses"))).alias("null_count"),
            F.sum(F.when(is_orphan, F.col("uses"))).alias("orphan_count"),
            F.count_if(is_orphan).alias("missing_keys"),
        )
        .fillna(0)
    )
