"""Maintain stored totals incrementally by applying deltas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmirror.functions.names import quoted_col, columns
from shopmirror.storage.snapshots import Snapshot


def get_last_applied_step(totals: Snapshot) -> int | None:
    """Return the last step applied to the totals, or None if none has been applied."""
    return totals.version().properties.get("step")


def add_to_totals(
    totals: Snapshot,
    deltas: DataFrame,
    group_cols: list[str],
    count_col: str,
    step: int,
) -> bool:
    """Add ``deltas`` to each group's stored measures, once per increasing ``step``.

    Groups whose ``count_col`` drops to zero are removed. The step number is committed together
    with the rows, so the update is idempotent: a replayed step is a no-op and returns False.
    """
    base = totals.settle()
    if step <= base.properties.get("step", -1):
        return False
    sums = [
        F.sum(quoted_col(field.name)).cast(field.dataType).alias(field.name)
        for field in base.schema
        if field.name not in group_cols
    ]
    updated = (
        totals.read(base).unionByName(deltas).groupBy(columns(group_cols)).agg(*sums)
    )
    non_empty = updated.filter(quoted_col(count_col) != 0).select(
        columns(base.schema.names)
    )
    totals.revise(base, non_empty, properties={"step": step})
    return True
