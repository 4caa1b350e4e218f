"""Approximate quantiles for decimal columns. Results are always values present in the input."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmirror.functions.names import quoted_col, columns
from shopmirror.operators.skew import null_safe_join
from shopmirror.storage.workspace import materialize

_DOUBLE_PRECISION_DIGITS = 15


def decimal_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    quantiles: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return a decimal column's ``value_count`` and one column per named quantile, by group.

    The rank error is at most the group size divided by ``accuracy``. Spark's sketch stores doubles,
    so an estimate that exceeds double precision is joined back to the few values that large to
    recover an exact decimal. ``df`` is evaluated once.
    """
    decimal_type = df.schema[value_col].dataType
    values = df.select(*columns(group_cols), quoted_col(value_col).alias("_value"))
    values = materialize(values.dropna(subset="_value"))
    double_value = F.col("_value").cast("double")
    group_stats = values.groupBy(columns(group_cols)).agg(
        F.count("*").alias("value_count"),
        F.percentile_approx(double_value, list(quantiles.values()), accuracy).alias(
            "_estimates"
        ),
    )
    estimates = group_stats.select(
        "*", F.posexplode("_estimates").alias("_index", "_rounded")
    )
    exact_lookup = (
        values.filter(
            F.abs("_value") >= 10 ** (_DOUBLE_PRECISION_DIGITS - decimal_type.scale)
        )
        .groupBy(*columns(group_cols), double_value.alias("_rounded"))
        .agg(F.min("_value").alias("_exact"))
    )
    exact_value = F.coalesce("_exact", F.col("_rounded").cast(decimal_type))
    quantile_aggs = [
        F.min(F.when(F.col("_index") == index, exact_value)).alias(label)
        for index, label in enumerate(quantiles)
    ]
    joined = null_safe_join(estimates, exact_lookup, [*group_cols, "_rounded"], "left")
    return joined.groupBy(*columns(group_cols), "value_count").agg(*quantile_aggs)
