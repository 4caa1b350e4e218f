"""Text expressions. Lengths and positions are measured in Unicode code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_middle(text: Column) -> Column:
    """Mask all but the first and last characters, or all characters if there are at most two."""
    length = F.length(text)
    mask = F.lit("*")
    masked = F.concat(
        F.left(text, F.lit(1)), F.repeat(mask, length - 2), F.right(text, F.lit(1))
    )
    return F.when(length > 2, masked).otherwise(F.repeat(mask, length))


def replace_literal(text: Column, old: str, new: str) -> Column:
    """Replace all non-overlapping occurrences of ``old``, from left to right."""
    if not old:
        raise ValueError("The text to search for must not be empty")
    return F.replace(text, F.lit(old), F.lit(new))


def count_literal(text: Column, substring: str) -> Column:
    """Count non-overlapping occurrences of ``substring``. Return 0 for null text."""
    removed_chars = F.length(text) - F.length(replace_literal(text, substring, ""))
    return F.coalesce((removed_chars / len(substring)).cast("int"), F.lit(0))
