"""Schema validation and alignment for comparing tables column by column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from shopmirror.errors import SchemaMismatchError
from shopmirror.functions.names import columns


def align_columns(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Reorder columns to match ``reference``. Raise on a name or type mismatch; never cast."""
    require_same_columns(df, reference)
    return (
        df if df.columns == reference.columns else df.select(columns(reference.columns))
    )


def require_same_columns(df: DataFrame, reference: DataFrame) -> None:
    """Raise if the column names or types differ, ignoring column order."""
    actual = dict(df.dtypes)
    expected = dict(reference.dtypes)
    mismatches = [
        f"{name} is {actual.get(name, 'missing')} against {expected.get(name, 'missing')}"
        for name in expected | actual
        if actual.get(name) != expected.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError(
            "The tables' columns differ: " + "; ".join(mismatches)
        )


def add_missing_columns(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Append a typed null column for each ``reference`` column that is missing from ``df``."""
    missing = [field for field in reference.schema if field.name not in df.columns]
    return df.select(
        "*", *[F.lit(None).cast(field.dataType).alias(field.name) for field in missing]
    )


def require_comparable(df: DataFrame) -> None:
    """Raise if any column has a type that Spark cannot compare for equality."""
    if names := [
        field.name for field in df.schema if not _is_comparable(field.dataType)
    ]:
        raise SchemaMismatchError(
            f"Columns {names} hold maps or variants, which have no equality"
        )


def require_keys(df: DataFrame, keys: list[str]) -> None:
    """Raise unless ``keys`` is a non-empty list of columns in ``df``."""
    if isinstance(keys, str) or not keys:
        raise ValueError("The key must be a list of one or more column names")
    if missing := [key for key in keys if key not in df.columns]:
        raise SchemaMismatchError(f"The table lacks the key columns {missing}")


def union_extracts(extracts: dict[str, DataFrame], origin: str = "origin") -> DataFrame:
    """Union extracts of the same table, recording each extract's name in the ``origin`` column."""
    (first_name, first_df), *others = extracts.items()
    if origin in first_df.columns:
        raise SchemaMismatchError(f"The table already has a column {origin!r}")
    combined = first_df.withColumn(origin, F.lit(first_name))
    for name, df in others:
        combined = combined.unionByName(
            align_columns(df, first_df).withColumn(origin, F.lit(name))
        )
    return combined


def _is_comparable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_comparable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_comparable(field.dataType) for field in data_type)
    return not isinstance(data_type, MapType | VariantType)
