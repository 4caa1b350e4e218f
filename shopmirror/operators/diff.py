"""Compare a source table with its target, with or without a key.

Columns are matched by name, equality is null-safe and values are compared in full, never by hash.
Without a key, both tables are unioned and grouped once, so partial aggregation collapses heavily
duplicated rows before the shuffle. With a key, the same aggregation checks the key columns for
uniqueness, and the rows are then compared in a single full outer join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmirror.errors import DuplicateKeyError
from shopmirror.functions.names import quoted_col, columns
from shopmirror.operators.schema import (
    align_columns,
    require_comparable,
    require_keys,
    union_extracts,
)
from shopmirror.operators.skew import null_safe_join
from shopmirror.storage.workspace import pinned

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
UNCHANGED = "unchanged"


def compare_row_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return each distinct row in either table with its ``source_count`` and ``target_count``."""
    return (
        _union_source_and_target(source, target)
        .groupBy(columns(source.columns))
        .agg(
            F.count_if(F.col("_side") == "source").alias("source_count"),
            F.count_if(F.col("_side") == "target").alias("target_count"),
        )
    )


def find_new_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct source rows that are missing from the target, like SQL's EXCEPT."""
    new_rows = compare_row_counts(source, target).filter(F.col("target_count") == 0)
    return new_rows.drop("source_count", "target_count")


def require_unique_keys(source: DataFrame, target: DataFrame, keys: list[str]) -> None:
    """Raise if the schemas are incompatible or either table has duplicate keys."""
    require_keys(target, keys)
    require_comparable(target)
    key_counts = compare_row_counts(
        align_columns(source, target).select(columns(keys)),
        target.select(columns(keys)),
    )
    duplicate_keys = key_counts.filter(F.greatest("source_count", "target_count") > 1)
    if not duplicate_keys.isEmpty():
        duplicate_rows = [
            null_safe_join(df, duplicate_keys, keys, "left_semi")
            for df in (source, target)
        ]
        message = f"Refusing a repeated key: {duplicate_keys.count()} values of ({', '.join(keys)})"
        raise DuplicateKeyError(message, find_duplicate_keys(*duplicate_rows, keys))


def diff_by_key(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Return the key columns, ``old_row``, ``new_row`` and ``change_type`` per key in either table.

    Keys must be unique. Rows are structs in the target's column order, or null where the key is
    missing from that side.
    """
    require_keys(target, keys)
    require_comparable(target)

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.struct(columns(target.columns)).alias(name))

    old, new = F.col("old_row"), F.col("new_row")
    join_condition = [old[key].eqNullSafe(new[key]) for key in keys]
    change_type = (
        F.when(old.isNull(), INSERT)
        .when(new.isNull(), DELETE)
        .when(old.eqNullSafe(new), UNCHANGED)
        .otherwise(UPDATE)
    )
    joined = pack_as_struct(target, "old_row").join(
        pack_as_struct(align_columns(source, target), "new_row"), join_condition, "full"
    )
    key_cols = [F.coalesce(new[key], old[key]).alias(key) for key in keys]
    return joined.select(*key_cols, old, new, change_type.alias("change_type"))


def classify(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Return the ``change_type`` of every key, raising eagerly on duplicate keys."""
    source, target = pinned(source), pinned(target)
    require_unique_keys(source, target, keys)
    return diff_by_key(source, target, keys).drop("old_row", "new_row")


def count_pending_changes(
    source: DataFrame, target: DataFrame, keys: list[str]
) -> DataFrame:
    """Return one row with the target's ``row_count`` and the number of keys a merge would change.

    Keys must be unique.
    """
    return diff_by_key(source, target, keys).agg(
        F.count("old_row").alias("row_count"),
        F.count_if(F.col("change_type") != UNCHANGED).alias("pending_count"),
    )


def find_changed_fields(
    source: DataFrame, target: DataFrame, keys: list[str]
) -> DataFrame:
    """Return one row per key and changed column, with the old and new values as strings.

    Keys must be unique. Only keys present in both tables are compared.
    """
    require_keys(target, keys)
    require_comparable(target)
    row = F.struct(columns(target.columns))
    old, new = F.col("old_row"), F.col("new_row")
    joined = null_safe_join(
        target.select(*columns(keys), row.alias("old_row")),
        align_columns(source, target).select(*columns(keys), row.alias("new_row")),
        keys,
        "inner",
    )
    fields = [
        F.struct(
            F.lit(name).alias("column_name"),
            old[name].cast("string").alias("old_value"),
            new[name].cast("string").alias("new_value"),
            old[name].eqNullSafe(new[name]).alias("_same"),
        )
        for name in target.columns
    ]
    updated = joined.filter(~old.eqNullSafe(new)).select(
        *columns(keys), F.inline(F.array(fields))
    )
    return updated.filter(~F.col("_same")).drop("_same")


def find_duplicate_keys(
    source: DataFrame, target: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the duplicate keys on each ``side``, with their total and distinct row counts."""
    require_keys(target, keys)
    return (
        _union_source_and_target(source, target)
        .groupBy("_side", *columns(source.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(quoted_col("_side").alias("side"), *columns(keys))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("version_count"))
        .filter(F.col("row_count") > 1)
    )


def _union_source_and_target(source: DataFrame, target: DataFrame) -> DataFrame:
    require_comparable(source)
    return union_extracts({"source": source, "target": target}, origin="_side")
