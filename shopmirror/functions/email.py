"""Splitting and masking e-mail addresses with native expressions.

An address is valid if it holds an '@' that is not its first character. Nothing is trimmed or
changed in case. A malformed address gives null: it neither fails a job nor passes unmasked.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmirror.functions.text import mask_middle


def is_valid_email(address: Column) -> Column:
    """True for a valid address; false for any other text and for null."""
    return F.coalesce(F.instr(address, "@") > 1, F.lit(False))


def local_part(address: Column) -> Column:
    """The text before the first '@' of a valid address."""
    return F.when(is_valid_email(address), F.substring_index(address, "@", 1))


def email_domain(address: Column) -> Column:
    """The text after the first '@' of a valid address. It may be empty or hold another '@'."""
    return F.when(is_valid_email(address), F.substr(address, F.instr(address, "@") + 1))


def mask_email(address: Column) -> Column:
    """Star the inside of the local part: 'shop@shop.example' gives 's**p@shop.example'."""
    return F.concat(mask_middle(local_part(address)), F.lit("@"), email_domain(address))
