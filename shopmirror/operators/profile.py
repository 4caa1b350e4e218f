"""Single-pass profiling for tables with arbitrary schemas."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shopmirror.functions.names import quoted_col
from shopmirror.session import run_concurrently
from shopmirror.sources.tables import Tables

# 2**14 registers give a HyperLogLog estimate a standard error of 0.8%.
_REGISTER_BITS = 14
# A frequent-items sketch with _COUNTERS_PER_SHARE / min_share counters has a frequency error of
# at most min_share / 4.
_COUNTERS_PER_SHARE = 12
_MERGE_GROUPS = 256


def describe_tables(
    spark: SparkSession,
    source: Tables,
    tables: Sequence[str],
    describe: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Profile tables concurrently and union the results, with ``table_name`` as the first column."""

    def profile_table(table: str) -> DataFrame:
        return describe(source[table]).select(F.lit(table).alias("table_name"), "*")

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, profile_table, tables).values()
    )


def null_counts(rows: DataFrame) -> DataFrame:
    """Return each column's name, 1-based ``position``, ``row_count`` and ``null_count``."""
    return _aggregate_per_column(
        rows,
        [
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(position).alias("position"),
                F.count("*").alias("row_count"),
                F.count_if(quoted_col(name).isNull()).alias("null_count"),
            )
            for position, name in enumerate(rows.columns, start=1)
        ],
    )


def compare_columns(live: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compare column types and non-null counts between a live table and its snapshot.

    Returns one row per column in either table, with the type of schema change in ``verdict``.
    """

    def profile(rows: DataFrame, prefix: str) -> DataFrame:
        aggregates = [
            F.struct(F.lit(name), F.lit(dtype), F.count(quoted_col(name)))
            for name, dtype in rows.dtypes
        ]
        return _aggregate_per_column(rows, aggregates).toDF(
            "column_name", f"{prefix}_type", f"{prefix}_filled"
        )

    old_type = F.col("snapshot_type")
    new_type = F.col("live_type")
    verdict = (
        F.when(old_type.isNull(), "added")
        .when(new_type.isNull(), "dropped")
        .when(old_type != new_type, "retyped")
        .otherwise("same")
    )
    joined = profile(snapshot, "snapshot").join(
        profile(live, "live"), "column_name", "full"
    )
    count_cols = ["snapshot_filled", "live_filled"]
    return joined.select(
        "column_name", old_type, new_type, *count_cols, verdict.alias("verdict")
    )


def distinct_estimates(rows: DataFrame) -> DataFrame:
    """Return each column's name, exact non-null ``filled_count`` and ``distinct_estimate``."""
    partial_aggs, final_aggs = [], []
    for index, name in enumerate(rows.columns):
        partial_aggs += [
            F.count(quoted_col(name)).alias(f"filled_{index}"),
            _distinct_sketch(quoted_col(name)).alias(f"sketch_{index}"),
        ]
        non_null_count = F.coalesce(F.sum(f"filled_{index}"), F.lit(0))
        estimate = F.least(
            F.hll_sketch_estimate(F.hll_union_agg(f"sketch_{index}")), non_null_count
        )
        final_aggs.append(F.struct(F.lit(name), non_null_count, estimate))
    merged = _aggregate_per_column(
        _group_for_tree_merge(rows).agg(*partial_aggs), final_aggs
    )
    return merged.toDF("column_name", "filled_count", "distinct_estimate")


def estimate_distinct(value: Column) -> Column:
    """Return an aggregate estimating distinct non-null values, capped at the non-null count."""
    return F.least(F.hll_sketch_estimate(_distinct_sketch(value)), F.count(value))


def frequent_values(rows: DataFrame, column_name: str, min_share: float) -> DataFrame:
    """Return a column's frequent values as ``value``, ``estimate`` and ``total``.

    Includes every value that occurs in at least ``min_share`` of the non-null rows, and none below
    half that threshold. Only fixed-size sketches are shuffled, regardless of cardinality.
    """
    num_counters = round(_COUNTERS_PER_SHARE / min_share)
    top_k = round(2 / min_share)
    return (
        _group_for_tree_merge(
            rows.select(quoted_col(column_name).alias("value")).dropna()
        )
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
            F.count("*").alias("total"),
        )
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("total").alias("total"),
        )
        .select(F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total")
        .toDF("value", "estimate", "total")
        .filter(F.col("estimate") >= F.col("total") * (0.75 * min_share))
    )


def _distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of the non-null values.

    Values are hashed first to support all types and empty strings, which the sketch would skip.
    """
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )


def _group_for_tree_merge(rows: DataFrame) -> GroupedData:
    """Group input partitions so their sketches merge in two stages instead of in a single task."""
    return rows.groupBy(F.spark_partition_id() % _MERGE_GROUPS)


def _aggregate_per_column(rows: DataFrame, aggregates: list[Column]) -> DataFrame:
    return rows.agg(F.array(aggregates).alias("per_column")).select(
        F.inline("per_column")
    )
