"""Apply a change data capture (CDC) log to a table.

A log has the table's columns, holding the full row after the change, plus three metadata columns:
``change_id`` (higher means later), ``changed_at`` and ``op`` ('D' deletes the key, anything else
upserts its row). Changes may arrive out of order and may include exact duplicates. In this module,
a key's *state* is its row as a struct, or null while the key doesn't exist.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopmirror.functions.names import columns
from shopmirror.operators.schema import require_keys, require_same_columns
from shopmirror.operators.skew import null_safe_join, with_slice
from shopmirror.storage.workspace import materialize

INSERT_OP = "I"
UPDATE_OP = "U"
DELETE_OP = "D"


def get_latest_states(log: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest ``change_id`` and ``state`` per logged key, using ``table``'s schema."""
    return (
        _extract_log_states(log, table, keys)
        .groupBy(columns(keys))
        .agg(
            F.max("change_id").alias("change_id"),
            F.max_by("state", "change_id").alias("state"),
        )
    )


def apply_changes(table: DataFrame, log: DataFrame, keys: list[str]) -> DataFrame:
    """Return the table with all changes in the log applied."""
    upserts = get_latest_states(log, table, keys).filter(F.col("state").isNotNull())
    return _get_unchanged_rows(table, log, keys).unionByName(upserts.select("state.*"))


def daily_net_changes(table: DataFrame, log: DataFrame, keys: list[str]) -> DataFrame:
    """Return net insert, update and delete counts and the closing ``row_count`` per logged ``day``.

    All days are computed in one pass. The log is first aggregated to one row per key and day, so
    every window partition is bounded by the number of days.
    """
    daily_states = (
        _extract_log_states(log, table, keys, "changed_at")
        .groupBy(*columns(keys), F.to_date("changed_at").alias("day"))
        .agg(
            F.max("change_id").alias("change_id"),
            F.max_by("state", "change_id").alias("state"),
        )
    )
    initial_states = _get_initial_states(table, log, keys)
    timeline = daily_states.unionByName(initial_states, allowMissingColumns=True)
    # The initial state has a null day and change id, so it sorts first. A change with an earlier
    # date may have a higher change id than one with a later date, hence the running maximum.
    day_window = Window.partitionBy(columns(keys)).orderBy("day")
    old, new = F.col("old"), F.col("new")
    counts = (
        timeline.withColumn(
            "new", F.max_by("state", F.struct("change_id")).over(day_window)
        )
        .withColumn("old", F.lag("new").over(day_window))
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count_if(old.isNull() & new.isNotNull()).alias("inserted"),
            F.count_if(old != new).alias("updated"),
            F.count_if(old.isNotNull() & new.isNull()).alias("deleted"),
        )
    )
    cumulative_delta = F.sum(F.col("inserted") - F.col("deleted")).over(
        Window.orderBy("day")
    )
    return counts.withColumn(
        "row_count", cumulative_delta + table.agg(F.count("*")).scalar()
    )


def build_version_history(
    table: DataFrame, log: DataFrame, keys: list[str], n_slices: int | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each key, with ``version``, ``valid_from`` and ``valid_to``.

    No-op changes are ignored. Rows from the initial table have a null ``valid_from``, and current
    rows have a null ``valid_to``.

    A hot key may account for much of the log, so no window spans all of a key's changes. The log is
    split into ``n_slices`` ranges of change ids. Windows run within a slice, and one summary row
    per key and slice carries the required state across slice boundaries.
    """
    log_states = _extract_log_states(log, table, keys, "changed_at")
    changes = with_slice(log_states, "change_id", "slice", n_slices).distinct()
    initial_states = _get_initial_states(table, log, keys).withColumns(
        {"slice": F.lit(-1), "change_id": F.lit(0)}
    )
    timeline = changes.unionByName(initial_states, allowMissingColumns=True)
    versions = _number_versions(materialize(_drop_noop_changes(timeline, keys)), keys)
    unchanged_rows = _get_unchanged_rows(table, log, keys).withColumn(
        "version", F.lit(1)
    )
    return versions.unionByName(unchanged_rows, allowMissingColumns=True)


def _drop_noop_changes(timeline: DataFrame, keys: list[str]) -> DataFrame:
    within_slice, across_slices = _slice_windows(keys)
    slice_summaries = (
        timeline.groupBy(*columns(keys), "slice")
        .agg(F.max_by("state", "change_id").alias("state"))
        .withColumn("slice", F.lead("slice").over(across_slices))
        .filter(F.col("slice").isNotNull())
    )
    return (
        timeline.unionByName(slice_summaries, allowMissingColumns=True)
        .withColumn(
            "is_idle", F.col("state").eqNullSafe(F.lag("state").over(within_slice))
        )
        .filter(F.col("change_id").isNotNull() & ~F.col("is_idle"))
        .drop("is_idle")
    )


def _number_versions(timeline: DataFrame, keys: list[str]) -> DataFrame:
    within_slice, across_slices = _slice_windows(keys)
    slice_summaries = (
        timeline.groupBy(*columns(keys), "slice")
        .agg(
            F.count("state").alias("versions"),
            F.min_by("changed_at", "change_id").alias("start"),
        )
        .select(
            *columns(keys),
            "slice",
            (F.sum("versions").over(across_slices) - F.col("versions")).alias(
                "versions_before"
            ),
            F.lead("start").over(across_slices).alias("next_start"),
        )
    )
    version = F.first("versions_before").over(within_slice) + F.count("state").over(
        within_slice
    )
    valid_to = F.coalesce(
        F.lead("changed_at").over(within_slice),
        F.first("next_start").over(within_slice),
    )
    return (
        timeline.unionByName(slice_summaries, allowMissingColumns=True)
        .withColumns({"version": version.cast("int"), "valid_to": valid_to})
        .filter(F.col("state").isNotNull())
        .select(
            "state.*", "version", F.col("changed_at").alias("valid_from"), "valid_to"
        )
    )


def _slice_windows(keys: list[str]) -> tuple[WindowSpec, WindowSpec]:
    """Return window specs over a key's rows within one slice and across its slices.

    Summary rows have a null change id, so they sort first within a slice.
    """
    within_slice = Window.partitionBy(*columns(keys), "slice").orderBy("change_id")
    return within_slice, Window.partitionBy(columns(keys)).orderBy("slice")


def _extract_log_states(
    log: DataFrame, table: DataFrame, keys: list[str], *extra_cols: str
) -> DataFrame:
    require_keys(table, keys)
    data_cols = [name for name in log.columns if name in table.columns]
    require_same_columns(log.select(columns(data_cols)), table)
    state = F.when(F.col("op") != DELETE_OP, F.struct(columns(table.columns)))
    return log.select(*columns(keys), "change_id", *extra_cols, state.alias("state"))


def _get_unchanged_rows(table: DataFrame, log: DataFrame, keys: list[str]) -> DataFrame:
    return null_safe_join(
        table, log.select(columns(keys)).distinct(), keys, "left_anti"
    )


def _get_initial_states(table: DataFrame, log: DataFrame, keys: list[str]) -> DataFrame:
    affected_rows = null_safe_join(
        table, log.select(columns(keys)).distinct(), keys, "left_semi"
    )
    return affected_rows.select(
        *columns(keys), F.struct(columns(table.columns)).alias("state")
    )
