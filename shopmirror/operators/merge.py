"""Merge a source table into its stored snapshot by key.

A merge pins the source, so concurrent source updates do not affect it. It validates the keys,
detects changes with a single join, and writes the source and retained rows without another
shuffle. The snapshot is modified only after validation passes, and only if something changed.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmirror.errors import MergeValidationError
from shopmirror.functions.names import columns
from shopmirror.operators.diff import (
    DELETE,
    INSERT,
    UNCHANGED,
    UPDATE,
    diff_by_key,
    require_unique_keys,
)
from shopmirror.operators.schema import (
    align_columns,
    require_comparable,
    require_keys,
    union_extracts,
    add_missing_columns,
)
from shopmirror.operators.skew import build_skewed_key_filter, null_safe_join
from shopmirror.session import run_concurrently
from shopmirror.sources.tables import Tables
from shopmirror.storage.snapshots import Snapshot, SnapshotStore
from shopmirror.storage.workspace import materialize, pinned

log = logging.getLogger(__name__)

KEPT = "kept"
HELD = "held"
FILLED = "filled"


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge.

    ``rows`` is the snapshot read back after the merge. ``changes`` holds the ``change_type`` of
    every key not classified as unchanged. ``known_counts`` is set if the merge already computed
    the change counts.
    """

    rows: DataFrame
    changes: DataFrame
    keys: list[str]
    known_counts: dict[str, int] | None = None
    touched_partitions: list[str | None] = field(default_factory=list)

    @cached_property
    def counts(self) -> dict[str, int]:
        """The number of keys per change type, computed on first access unless already known."""
        return (
            _count_types(self.changes)
            if self.known_counts is None
            else self.known_counts
        )

    def labelled_rows(self) -> DataFrame:
        """Return the snapshot rows with their ``change_type``."""
        labels = self.changes.select(*columns(self.keys), "change_type")
        labelled = null_safe_join(self.rows, labels, self.keys, "left")
        return labelled.withColumn(
            "change_type", F.coalesce("change_type", F.lit(UNCHANGED))
        )

    def deleted_rows(self) -> DataFrame:
        """Return the rows deleted by ``merge_into`` with their ``change_type``."""
        return self.changes.filter(F.col("change_type") == DELETE).select(
            "old_row.*", "change_type"
        )


def merge_into(
    snapshot: Snapshot,
    source: DataFrame,
    keys: list[str],
    *,
    delete_missing: bool = True,
    max_deletes: int | None = None,
    allow_added_columns: bool = False,
) -> MergeResult:
    """Upsert the source into the snapshot and delete keys that are missing from the source.

    An empty source therefore empties the snapshot. With ``delete_missing=False``, missing keys are
    retained and labelled 'kept'. Duplicate keys, schema mismatches and more than ``max_deletes``
    deletes raise an error. With ``allow_added_columns``, source-only columns are appended to the
    snapshot schema, and rows that differ only in those columns are labelled 'filled'.

    Insert-only changes are appended. Otherwise the snapshot is rewritten, or just the affected
    partitions if it is partitioned.
    """
    base = snapshot.settle()
    existing = snapshot.read(base)
    target = add_missing_columns(existing, source) if allow_added_columns else existing
    has_new_columns = target.columns != existing.columns
    require_keys(existing, keys)
    source = pinned(align_columns(source, target))
    require_unique_keys(source, target, keys)

    changes = diff_by_key(source, target, keys).filter(
        F.col("change_type") != UNCHANGED
    )
    change_type = _change_type_expr(
        delete_missing, existing.columns if has_new_columns else None
    )
    changes = materialize(changes.withColumn("change_type", change_type))
    counts = _count_types(changes)
    if max_deletes is not None and counts.get(DELETE, 0) > max_deletes:
        raise MergeValidationError(
            f"Merge refused: {counts[DELETE]} deletes, {max_deletes} allowed"
        )
    if counts.keys() <= {KEPT} and not has_new_columns:
        return MergeResult(existing, changes, keys, counts)

    def get_rows(side: str, *change_types: str) -> DataFrame:
        return changes.filter(F.col("change_type").isin(*change_types)).select(
            f"{side}.*"
        )

    new_rows = get_rows("new_row", UPDATE, INSERT)
    old_rows = get_rows("old_row", UPDATE, DELETE)
    partitions = (
        None if has_new_columns else base.partitions_of(old_rows.unionByName(new_rows))
    )
    if counts.keys() <= {KEPT, INSERT} and not has_new_columns:
        rows = snapshot.append(base, new_rows)
    else:
        merged = (
            source.unionByName(get_rows("old_row", KEPT)) if KEPT in counts else source
        )
        if partitions is not None:
            merged = merged.filter(base.partitioning.among(partitions))
        rows = snapshot.revise(base, merged, partitions=partitions)
    return MergeResult(rows, changes, keys, counts, partitions or [])


def merge_with_quarantine(
    snapshot: Snapshot, source: DataFrame, keys: list[str], quarantine: Snapshot
) -> MergeResult:
    """Merge on a key that may not be unique, quarantining conflicts instead of failing.

    Identical rows are deduplicated. A key with multiple distinct source rows is a conflict: those
    rows overwrite ``quarantine``, and the key's snapshot rows are retained and labelled 'held'.

    Both tables are shuffled once to build a labelled DataFrame, which is then filtered to produce
    the quarantine, the new snapshot and the changes.
    """
    base = snapshot.settle()
    target = snapshot.read(base)
    require_keys(target, keys)
    require_comparable(source)
    labelled = _classify_distinct_rows(
        pinned(align_columns(source, target)), target, keys
    )
    in_source = F.col("_in_source")
    change = F.col("_change")
    labelled = materialize(labelled.filter(in_source | change.isin(HELD, DELETE)))

    is_conflict = change == HELD
    target_cols = columns(target.columns)
    quarantine.replace(labelled.filter(is_conflict & in_source).select(target_cols))
    merged = labelled.filter(F.when(is_conflict, ~in_source).otherwise(in_source))
    rows = snapshot.revise(base, merged.select(target_cols))

    # Inserted and updated keys have only their source row here; other keys may have several rows.
    one_per_key = change.isin(INSERT, UPDATE) | (
        change.isin(HELD, DELETE) & F.col("_first")
    )
    changes = labelled.filter(one_per_key).select(
        *columns(keys), change.alias("change_type")
    )
    return MergeResult(rows, changes, keys)


def merge_tables(
    source: Tables, keys: Mapping[str, list[str]], store: SnapshotStore
) -> DataFrame:
    """Merge each table named in ``keys`` into its snapshot and return one report row per table.

    A table that fails validation is left unchanged and reported as 'rejected'. The others proceed.
    """

    def merge_table(table: str) -> DataFrame:
        snapshot = store.snapshot(table)
        try:
            result = merge_into(snapshot, source[table], keys[table])
        except MergeValidationError as exc:
            log.error("%s is untouched: %s", snapshot.path, exc)
            return _build_merge_report(
                table, "rejected", snapshot.read(), None, None, None
            )
        counts = [
            result.counts.get(change_type, 0)
            for change_type in (INSERT, UPDATE, DELETE)
        ]
        return _build_merge_report(table, "merged", result.rows, *counts)

    return reduce(
        DataFrame.unionByName, run_concurrently(store.spark, merge_table, keys).values()
    )


def _classify_distinct_rows(
    source: DataFrame, target: DataFrame, keys: list[str]
) -> DataFrame:
    """Return each table's distinct rows with ``_in_source`` and their key's ``_change`` type.

    ``_first`` flags one row per key. Rows are classified in a window partitioned by key. Skewed
    keys would cause straggler tasks, so their rows are shuffled on all columns instead, and the
    change type is joined back.
    """
    combined = union_extracts({"source": source, "target": target}, origin="_side")
    combined = combined.withColumn("_in_source", F.col("_side") == "source").drop(
        "_side"
    )
    values = columns(name for name in target.columns if name not in keys)

    def classify_with_window(rows: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(columns(keys))
        rank_window = key_window.orderBy(*values, "_in_source")
        ranks = {
            "_place": F.row_number().over(rank_window),
            "_rank": F.rank().over(rank_window),
        }
        deduped = rows.withColumns(ranks).filter(F.col("_place") == F.col("_rank"))
        deduped = deduped.withColumn("_first", F.col("_place") == 1).drop(*ranks)
        return deduped.withColumn(
            "_change", _change(values, lambda agg: agg.over(key_window))
        )

    is_skewed = build_skewed_key_filter(combined, keys)
    if is_skewed is None:
        return classify_with_window(combined)
    skewed_rows = combined.filter(is_skewed).distinct()
    row = F.struct(*values, "_in_source")
    key_aggs = _change(values).alias("_change"), F.min(row).alias("_least")
    labels = skewed_rows.groupBy(columns(keys)).agg(*key_aggs)
    joined = null_safe_join(skewed_rows, F.broadcast(labels), keys, "inner")
    joined = joined.withColumn("_first", row.eqNullSafe(F.col("_least"))).drop("_least")
    return classify_with_window(combined.filter(~is_skewed)).unionByName(joined)


def _change(
    values: list[Column], per_key: Callable[[Column], Column] = lambda agg: agg
) -> Column:
    """Derive a key's change type from aggregates over its distinct source and target rows."""
    in_source = F.col("_in_source")
    row = F.struct(*values)
    source_count = per_key(F.count_if(in_source))
    target_count = per_key(F.count_if(~in_source))
    return (
        F.when(source_count > 1, HELD)
        .when(source_count == 0, DELETE)
        .when(target_count == 0, INSERT)
        .when(per_key(F.min(row)).eqNullSafe(per_key(F.max(row))), UNCHANGED)
        .otherwise(UPDATE)
    )


def _change_type_expr(
    delete_missing: bool, original_columns: list[str] | None
) -> Column:
    change_type = diff_type = F.col("change_type")
    if not delete_missing:
        change_type = F.when(diff_type == DELETE, KEPT).otherwise(change_type)
    if original_columns:
        old, new = F.col("old_row"), F.col("new_row")
        matches = [old[name].eqNullSafe(new[name]) for name in original_columns]
        change_type = F.when(
            reduce(and_, matches, diff_type == UPDATE), FILLED
        ).otherwise(change_type)
    return change_type


def _build_merge_report(
    table: str, outcome: str, rows: DataFrame, *counts: int | None
) -> DataFrame:
    inserted, updated, deleted = (F.lit(count).cast("long") for count in counts)
    return rows.agg(
        F.lit(table).alias("table_name"),
        F.lit(outcome).alias("outcome"),
        inserted.alias("inserted"),
        updated.alias("updated"),
        deleted.alias("deleted"),
        (F.count("*") - inserted - updated).alias("unchanged"),
        F.count("*").alias("row_count"),
    )


def _count_types(changes: DataFrame) -> dict[str, int]:
    return dict(changes.groupBy("change_type").count().collect())
