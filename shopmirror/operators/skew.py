"""Data skew utilities that keep a hot key from overloading a single task."""

from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmirror.functions.names import quoted_col, columns
from shopmirror.storage.workspace import materialize

_HOT_KEY_FRACTION = 0.05
_SAMPLE_FRACTION = 0.01
_SKEW_THRESHOLD_ROWS = 50_000
_MIN_RUN_LENGTH = 100
_TILE_ROWS = 128
_SLICES_PER_TASK = 4
_MAX_SLICES = 2048


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left (outer, semi, anti) join, keeping ``left``'s key columns.

    Adaptive execution can split a hot key of ``left`` even when ``right`` was just grouped by
    ``keys``. A plain join would reuse that aggregation's shuffle, which prevents the split.
    """
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    conditions = [
        quoted_col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def find_hot_values(df: DataFrame, col_names: list[str]) -> dict[str, list]:
    """Return each column's non-null values that occur in about 5% or more of sampled rows."""
    sample = df.select(columns(col_names)).sample(_SAMPLE_FRACTION, seed=1)
    k = F.lit(round(1 / _HOT_KEY_FRACTION))
    top_k_aggs = [
        F.call_function("approx_top_k", quoted_col(name), k) for name in col_names
    ]
    sample_size, *top_k_results = sample.agg(F.count("*"), *top_k_aggs).first()
    return {
        name: [
            value
            for value, count in top_k
            if value is not None and count >= _HOT_KEY_FRACTION * sample_size
        ]
        for name, top_k in zip(col_names, top_k_results)
    }


def build_skewed_key_filter(df: DataFrame, keys: list[str]) -> Column | None:
    """Return a predicate for keys with tens of thousands of rows, or None if sampling finds none.

    The predicate depends only on the key, so it never splits a key's rows. Use it to choose between
    two strategies that produce the same result.
    """
    key_hash = F.xxhash64(*columns(keys))
    counts = df.sample(_SAMPLE_FRACTION, seed=1).groupBy(key_hash.alias("mark")).count()
    skewed_keys = counts.filter(
        F.col("count") >= _SKEW_THRESHOLD_ROWS * _SAMPLE_FRACTION
    ).collect()
    return key_hash.isin([row.mark for row in skewed_keys]) if skewed_keys else None


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, hot_keys: list, spread_by: list[str]
) -> DataFrame:
    """Inner join with ``lookup``, salting ``hot_keys`` across tasks by the ``spread_by`` columns.

    Adaptive execution only splits partitions of hundreds of megabytes. Use salting when downstream
    per-row work is so expensive that even a smaller partition causes a straggler. The salt is a
    deterministic hash, so a retried task sends each row to the same partition.
    """
    if not hot_keys:
        return df.join(lookup, key)
    num_partitions = get_shuffle_partitions(df)
    num_salts = F.when(quoted_col(key).isin(hot_keys), num_partitions).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(*columns(spread_by)), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def tiled_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on keys that may have many distinct rows on both sides.

    Each side's rows for such a key are hashed into buckets, and each pair of buckets is one unit of
    work. The input is too small in bytes for adaptive execution to split. Both sides are read twice.
    """

    def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
        num_buckets = F.ceil(F.count("*") / _TILE_ROWS).cast("int").alias(output_col)
        return df.groupBy(columns(keys)).agg(num_buckets).filter(F.col(output_col) > 1)

    skewed_keys = materialize(
        count_buckets(left, "_left").join(count_buckets(right, "_right"), keys, "full")
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        bucket = F.pmod(F.hash(*columns(df.columns)), F.coalesce(side, F.lit(1)))
        all_buckets = F.explode(
            F.sequence(F.lit(0), F.coalesce(other_side, F.lit(1)) - 1)
        )
        tiles = df.join(skewed_keys, keys, "left").withColumns(
            {side: bucket, other_side: all_buckets}
        )
        return tiles.repartition(
            get_shuffle_partitions(df), *columns(keys), "_left", "_right"
        )

    left = assign_tiles(left, "_left", "_right")
    right = assign_tiles(right, "_right", "_left")
    return left.join(right, [*keys, "_left", "_right"]).drop("_left", "_right")


def with_slice(
    df: DataFrame, order: str, output_col: str, num_slices: int | None = None
) -> DataFrame:
    """Add a 0-based slice index by bucketing the numeric column ``order`` into quantiles.

    When grouped by key and slice, no group holds much more than ``1 / num_slices`` of all rows,
    and each key's slices follow the sort order.
    """
    num_slices = num_slices or min(
        _SLICES_PER_TASK * get_shuffle_partitions(df), _MAX_SLICES
    )
    probabilities = [index / num_slices for index in range(1, num_slices)] or [1.0]
    boundaries = sorted(
        set(df.approxQuantile(order, probabilities, 0.25 / num_slices))
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-inf, *boundaries, inf], inputCol=order, outputCol=output_col
    )
    return bucketizer.transform(df).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def running_total(
    df: DataFrame, key: str, date_col: str, seq_col: str, value_col: str
) -> DataFrame:
    """Add a ``running_total`` of ``value_col`` per key, ordered by ``date_col`` and ``seq_col``.

    ``seq_col`` must be numeric and unique. No window spans all rows of a key: cumulative sums are
    computed within each date and slice of ``seq_col``, then offset by the totals of the key's
    earlier dates and slices. ``df`` is read three times.
    """
    sliced = with_slice(df, seq_col, "_slice")
    group_cols = [key, date_col, "_slice"]
    offset_window = Window.partitionBy(quoted_col(key)).orderBy(
        quoted_col(date_col), "_slice"
    )
    offset = F.sum("_total").over(offset_window) - F.col("_total")
    totals = sliced.groupBy(columns(group_cols)).agg(
        F.sum(quoted_col(value_col)).alias("_total")
    )
    offsets = totals.select(*columns(group_cols), offset.alias("_start"))
    joined = null_safe_join(sliced, offsets, group_cols, "inner")
    local_sum = F.sum(quoted_col(value_col)).over(
        Window.partitionBy(columns(group_cols)).orderBy(quoted_col(seq_col))
    )
    return joined.withColumn("running_total", F.col("_start") + local_sum).drop(
        "_slice", "_start"
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by the positive count in ``count_col``, and drop that column.

    A large count is split into runs of about its square root, which are repartitioned across the
    cluster before they are exploded.
    """
    runs = split_into_runs(df, count_col)
    return expand_runs(
        runs.repartition(get_shuffle_partitions(df), *columns(runs.columns))
    )


def split_into_runs(df: DataFrame, count_col: str) -> DataFrame:
    """Split each row into distinct run-length encoded rows whose lengths sum to ``count_col``."""
    total = F.col(count_col).cast("long")
    run_length = F.greatest(F.lit(_MIN_RUN_LENGTH), F.ceil(F.sqrt(total)))
    return (
        df.withColumn(
            "_run_start", F.explode(F.sequence(F.lit(0), total - 1, run_length))
        )
        .withColumn(
            "_run_length", F.least(run_length, total - F.col("_run_start")).cast("int")
        )
        .drop(count_col)
    )


def compress_duplicates(df: DataFrame, condition: Column) -> DataFrame:
    """Run-length encode duplicate rows that match ``condition``. Other rows get a run length of 1.

    Only matching rows are shuffled.
    """
    is_match = condition.eqNullSafe(True)
    runs = split_into_runs(
        df.filter(is_match).groupBy(columns(df.columns)).count(), "count"
    )
    single_run_cols = {"_run_start": F.lit(0).cast("long"), "_run_length": F.lit(1)}
    return df.filter(~is_match).withColumns(single_run_cols).unionByName(runs)


def expand_runs(runs: DataFrame) -> DataFrame:
    """Explode the runs produced by ``split_into_runs`` into individual rows."""
    exploded = runs.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), "_run_length"))
    )
    return exploded.drop("_run_start", "_run_length", "_copy")
