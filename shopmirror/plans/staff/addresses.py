"""Validation and cleanup of employee email addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.functions.email import (
    email_domain,
    is_valid_email,
    local_part,
    mask_email,
)
from shopmirror.functions.text import count_literal, replace_literal
from shopmirror.shop import Shop
from shopmirror.sources.tables import Source


def split_email(spark: SparkSession, source: Source) -> DataFrame:
    """Split each email address into its local part and domain, flagging malformed addresses."""
    email = F.col("email")
    return Shop(spark, source).employees.select(
        "employee_number",
        is_valid_email(email).alias("is_valid"),
        local_part(email).alias("local_part"),
        email_domain(email).alias("email_domain"),
    )


def find_duplicate_mailbox_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find local parts shared by multiple employees, which would collide in a single domain."""
    mailbox = F.regexp_extract("email", "^([^@]+)@", 1)
    return (
        Shop(spark, source)
        .employees.groupBy(mailbox.alias("mailbox"))
        .agg(F.count("*").alias("employee_count"))
        .filter((F.col("mailbox") != "") & (F.col("employee_count") > 1))
    )


def replace_in_email(
    spark: SparkSession,
    source: Source,
    *,
    old: str = "oldshop.example",
    new: str = "shop.example"
) -> DataFrame:
    """Replace a literal string, such as a retired domain, in each email and count replacements."""
    email = F.col("email")
    return Shop(spark, source).employees.select(
        "employee_number",
        replace_literal(email, old, new).alias("new_email"),
        count_literal(email, old).alias("replacements"),
    )


def mask_employee_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Return employee numbers and masked emails, without names, for joining to shared data."""
    masked_email = mask_email(F.col("email")).alias("masked_email")
    return Shop(spark, source).employees.select("employee_number", masked_email)


def compute_mask_exposure_by_office(spark: SparkSession, source: Source) -> DataFrame:
    """Count malformed emails and masked values that uniquely identify an address, per office."""
    email, mask = F.col("email"), F.col("mask")
    counts_by_mask = (
        Shop(spark, source)
        .employees.groupBy("office_code", mask_email(email).alias("mask"))
        .agg(
            F.count("*").alias("employees"),
            F.count_distinct(F.when(is_valid_email(email), email)).alias("addresses"),
        )
    )
    return counts_by_mask.groupBy("office_code").agg(
        F.sum("employees").alias("employee_count"),
        F.sum(F.when(mask.isNull(), F.col("employees")).otherwise(0)).alias(
            "invalid_count"
        ),
        F.sum("addresses").alias("address_count"),
        F.count(mask).alias("mask_count"),
        F.count_if(F.col("addresses") == 1).alias("singled_out"),
    )
