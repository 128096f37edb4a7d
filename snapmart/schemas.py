"""Declared schemas of the e-commerce source tables and their keys.

Ingest reads each table with exactly these column names and types and fails
on any difference. Keys are the columns that identify a row in the source.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_CUSTOMER = (
    "customer_number BIGINT, customer_name STRING, contact_last_name STRING, "
    "contact_first_name STRING, phone STRING, address_line1 STRING, address_line2 STRING, "
    "city STRING, state STRING, postal_code STRING, country STRING, "
    "sales_rep_employee_number BIGINT, credit_limit DECIMAL(10,2)"
)
_ORDER = (
    "order_number BIGINT, order_date DATE, required_date DATE, shipped_date DATE, "
    "status STRING, comments STRING, customer_number BIGINT"
)
_PRODUCT_LINE = "product_line STRING, text_description STRING, html_description STRING, image BINARY"

# Table name -> Spark DDL of its columns, in stored order.
SOURCE_TABLES: dict[str, str] = {
    "shop_customers": _CUSTOMER,
    "customer_extract": _CUSTOMER,
    "shop_orders": _ORDER,
    "order_details": (
        "order_number BIGINT, product_code STRING, quantity_ordered INT, "
        "price_each DECIMAL(10,2), order_line_number INT"
    ),
    "order_updates": _ORDER + ", extracted_at TIMESTAMP_NTZ",
    "product_catalog": (
        "product_code STRING, product_name STRING, product_line STRING, product_scale STRING, "
        "product_vendor STRING, product_description STRING, quantity_in_stock INT, "
        "buy_price DECIMAL(10,2), msrp DECIMAL(10,2)"
    ),
    "product_lines": _PRODUCT_LINE,
    "product_lines_extract": _PRODUCT_LINE,
    "staff": (
        "employee_number BIGINT, last_name STRING, first_name STRING, extension STRING, "
        "email STRING, office_code STRING, reports_to BIGINT, job_title STRING"
    ),
    "offices": (
        "office_code STRING, city STRING, phone STRING, address_line1 STRING, "
        "address_line2 STRING, state STRING, country STRING, postal_code STRING, territory STRING"
    ),
    "payments": (
        "customer_number BIGINT, check_number STRING, payment_date DATE, amount DECIMAL(10,2)"
    ),
}

# Source keys. For order_details, payments and order_updates rows equal in
# the key are exact copies of each other.
KEYS: dict[str, tuple[str, ...]] = {
    "shop_customers": ("customer_number",),
    "customer_extract": ("customer_number",),
    "shop_orders": ("order_number",),
    "order_details": ("order_number", "product_code"),
    "order_updates": ("order_number", "extracted_at"),
    "product_catalog": ("product_code",),
    "product_lines": ("product_line",),
    "product_lines_extract": ("product_line",),
    "staff": ("employee_number",),
    "offices": ("office_code",),
    "payments": ("customer_number", "check_number"),
}

CUSTOMER_COLUMNS = [c.split()[0] for c in _CUSTOMER.split(", ")]
ORDER_COLUMNS = [c.split()[0] for c in _ORDER.split(", ")]


def schema_of(table: str) -> StructType:
    """The declared schema of a source table."""
    return StructType.fromDDL(SOURCE_TABLES[table])
