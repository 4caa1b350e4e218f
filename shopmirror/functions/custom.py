"""Apply user-defined Python text functions where Spark has no built-in expression."""

import sys
import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmirror.functions.names import quoted_col

TextFunction = Callable[[str], str | None]

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def apply_to_column(
    df: DataFrame, function: TextFunction, input_column: str, output_column: str
) -> DataFrame:
    """Add a column by applying ``function`` to a text column in an Arrow UDF, preserving nulls."""

    @F.arrow_udf("string")
    def apply_to_batch(texts: pa.Array) -> pa.Array:
        results = [
            None if text is None else function(text) for text in texts.to_pylist()
        ]
        return pa.array(results, pa.string())

    return df.withColumn(output_column, apply_to_batch(quoted_col(input_column)))


def search_key(text: str) -> str:
    """Strip accents and case-fold the text: 'É' becomes 'e' and 'ß' becomes 'ss'."""
    if text.isascii():
        return text.lower()
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    ).casefold()
