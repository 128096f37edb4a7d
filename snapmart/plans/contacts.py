"""Staff and customer contact jobs: e-mail local parts, masks and custom transforms."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.masking import (
    apply_string_function,
    local_part,
    mask_email,
    mask_inner,
    replace_local_part,
)
from snapmart.session import new_work_dir
from snapmart.sources.snapshots import publish
from snapmart.sources.tables import SourceTables

# The office whose staff the contact report lists by default.
REPORT_OFFICE = "5"


def office_contacts(staff: DataFrame, office_code: str = REPORT_OFFICE) -> DataFrame:
    """First name, last name and masked e-mail (column ``e-mail``) of one office's staff."""
    return staff.where(F.col("office_code") == F.lit(office_code)).select(
        "first_name", "last_name", mask_email("email").alias("e-mail")
    )


def role_contacts_in_country(
    staff: DataFrame, offices: DataFrame, country: str, job_title: str
) -> DataFrame:
    """Staff with ``job_title`` working in an office located in ``country``, masked.

    Office codes and values compare exactly; staff whose office code matches
    no office drop out.
    """
    located = offices.where(F.col("country") == F.lit(country)).select("office_code")
    return (
        staff.where(F.col("job_title") == F.lit(job_title))
        .join(located, "office_code", "left_semi")
        .select("first_name", "last_name", mask_email("email").alias("e-mail"))
    )


def japan_sales_rep_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales representatives working in Japan, with masked e-mail addresses."""
    t = SourceTables(spark, source_dir)
    return role_contacts_in_country(t.staff, t.offices, "Japan", "Sales Rep")


def email_local_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The text before the first '@' of every staff e-mail address."""
    staff = SourceTables(spark, source_dir).staff
    return staff.select("employee_number", local_part("email").alias("local_part"))


def staff_email_masks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staff e-mail address with its local part masked."""
    staff = SourceTables(spark, source_dir).staff
    return staff.select("employee_number", mask_email("email").alias("masked_email"))


def email_local_part_replaced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every occurrence of the local part replaced by '*', in addresses that have one."""
    staff = SourceTables(spark, source_dir).staff
    return staff.where(local_part("email").isNotNull()).select(
        "employee_number", replace_local_part("email").alias("replaced")
    )


def email_custom_transform(
    spark: SparkSession, source_dir: str, fn: Callable[[str], str] = str.upper
) -> DataFrame:
    """A caller's string function applied to every staff e-mail (upper-casing by default)."""
    staff = SourceTables(spark, source_dir).staff
    return staff.select("employee_number", apply_string_function(fn, "email").alias("email_upper"))


def contact_name_masks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer contact's last name with only its first and last character kept."""
    customers = SourceTables(spark, source_dir).shop_customers
    return customers.select("customer_number", mask_inner("contact_last_name").alias("masked_last_name"))


def office_contacts_masked_report(
    spark: SparkSession,
    source_dir: str,
    *,
    office_code: str = REPORT_OFFICE,
    result_path: str | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Publish one office's staff with masked e-mail addresses as a result table."""
    path = result_path or f"{new_work_dir(spark, 'reports')}/office_{office_code}_contacts"
    staff = SourceTables(spark, source_dir).staff
    stored = publish(office_contacts(staff, office_code), path, format=format)
    stored.show(truncate=50)
    return stored


# -- SQL stating each job's result over the source tables as views (checked in DuckDB) --

_AT = "instr(email, '@')"
_LP = f"substr(email, 1, {_AT} - 1)"


def _mask_sql(text: str) -> str:
    return (
        f"CASE WHEN length({text}) >= 3 THEN left({text}, 1) || repeat('*', length({text}) - 2)"
        f" || right({text}, 1) ELSE repeat('*', length({text})) END"
    )


EMAIL_LOCAL_PARTS_SQL = f"""
SELECT employee_number, CASE WHEN {_AT} > 1 THEN {_LP} END AS local_part FROM staff
"""

STAFF_EMAIL_MASKS_SQL = f"""
SELECT employee_number,
       CASE WHEN {_AT} > 1 THEN {_mask_sql(_LP)} || substr(email, {_AT}) END AS masked_email
FROM staff
"""

EMAIL_LOCAL_PART_REPLACED_SQL = f"""
SELECT employee_number, replace(email, {_LP}, '*') AS replaced FROM staff WHERE {_AT} > 1
"""

EMAIL_CUSTOM_TRANSFORM_SQL = "SELECT employee_number, upper(email) AS email_upper FROM staff"

CONTACT_NAME_MASKS_SQL = f"""
SELECT customer_number, {_mask_sql('contact_last_name')} AS masked_last_name FROM shop_customers
"""

OFFICE_CONTACTS_MASKED_SQL = f"""
SELECT first_name, last_name,
       CASE WHEN {_AT} > 1 THEN {_mask_sql(_LP)} || substr(email, {_AT}) END AS "e-mail"
FROM staff WHERE office_code = '5'
"""

JAPAN_SALES_REP_CONTACTS_SQL = f"""
SELECT s.first_name, s.last_name,
       CASE WHEN instr(s.email, '@') > 1
            THEN {_mask_sql("substr(s.email, 1, instr(s.email, '@') - 1)")} || substr(s.email, instr(s.email, '@'))
       END AS "e-mail"
FROM staff s
WHERE s.job_title = 'Sales Rep'
  AND s.office_code IN (SELECT office_code FROM offices WHERE country = 'Japan')
"""
