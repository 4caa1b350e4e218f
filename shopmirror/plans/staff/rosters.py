"""Shareable employee rosters. Emails are masked on read, before anything is written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.functions.email import mask_email
from shopmirror.shop import ROSTER_OFFICE, Shop
from shopmirror.sources.tables import Source
from shopmirror.storage.results import write_result
from shopmirror.storage.workspace import resolve_output_folder

OFFICE_ROSTER = "japan_employees"


def with_masked_email(employees: DataFrame) -> DataFrame:
    """Replace the ``email`` column with ``masked_email``."""
    masked = employees.withColumn("email", mask_email(F.col("email")))
    return masked.withColumnRenamed("email", "masked_email")


def masked_office_roster(
    spark: SparkSession,
    source: Source,
    *,
    office_code: str = ROSTER_OFFICE,
    output: str | None = None,
    result_format: str | None = None,
) -> DataFrame:
    """Write one office's employee roster, with masked emails in a column named 'e-mail'."""
    employees = Shop(spark, source).employees.filter(
        F.col("office_code") == office_code
    )
    roster = employees.select(
        "first_name", "last_name", mask_email(F.col("email")).alias("e-mail")
    )
    result = write_result(
        roster, f"{resolve_output_folder(spark, output)}/{OFFICE_ROSTER}", result_format
    )
    return result.withColumnRenamed("e-mail", "masked_email")


def write_masked_sales_reps_by_country(
    spark: SparkSession,
    source: Source,
    *,
    job_title: str = "Sales Rep",
    country: str = "Japan",
    output: str | None = None,
    result_format: str | None = None,
) -> DataFrame:
    """Write the sales rep roster for all offices in one country, with masked emails."""
    shop = Shop(spark, source)
    roster = (
        with_masked_email(shop.employees.filter(F.col("job_title") == job_title))
        .join(
            shop.offices.filter(F.col("country") == country), "office_code", "left_semi"
        )
        .select(
            "employee_number", "first_name", "last_name", "office_code", "masked_email"
        )
    )
    return write_result(
        roster, f"{resolve_output_folder(spark, output)}/sales_reps", result_format
    )


def write_masked_staff_snapshot(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    result_format: str | None = None,
) -> DataFrame:
    """Write a full copy of the employees table with masked emails."""
    employees = with_masked_email(Shop(spark, source).employees)
    return write_result(
        employees, f"{resolve_output_folder(spark, output)}/masked_staff", result_format
    )


def build_phone_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's name, office and extension, with the masked email as 'e-mail'."""
    return Shop(spark, source).employees.select(
        "first_name",
        "last_name",
        "office_code",
        "extension",
        mask_email(F.col("email")).alias("e-mail"),
    )
