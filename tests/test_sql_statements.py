"""Every job that carries SQL stating its result, compared with that SQL in DuckDB."""

import os

import pytest

from snapmart.plans import baskets, captures, changes, checks, contacts, duplicates, end_to_end, history, key_ranges, orders, payments, related, restatement, revenue, revenue_updates, snapshots, teams
from snapmart.streaming import alerts, sessions
from snapmart.streaming import captures as streaming
from tests.support import duck, rows_of, sql_rows

CASES = {
    "overdue_orders_alert": (alerts.overdue_orders_alert, alerts.OVERDUE_ORDERS_SQL),
    "event_sessions": (sessions.event_sessions, sessions.EVENT_SESSIONS_SQL),
    "frequent_baskets": (baskets.frequent_baskets, baskets.FREQUENT_BASKETS_SQL),
    "changed_key_ranges": (key_ranges.changed_key_ranges, key_ranges.CHANGED_KEY_RANGES_SQL),
    "latest_order_before_payment": (payments.latest_order_before_payment, payments.LATEST_ORDER_BEFORE_PAYMENT_SQL),
    "revenue_from_changes": (revenue_updates.revenue_from_changes, revenue_updates.REVENUE_FROM_CHANGES_SQL),
    "matching_customers": (duplicates.matching_customers, duplicates.MATCHING_CUSTOMERS_SQL),
    "team_sales_rollup": (teams.team_sales_rollup, teams.TEAM_SALES_SQL),
    "refresh_all_and_restate_reports": (restatement.refresh_all_and_restate_reports, restatement.RESTATED_FIGURES_SQL),
    "unpaid_orders_report": (payments.unpaid_orders_report, payments.UNPAID_ORDERS_SQL),
    "order_state_history": (history.order_state_history, history.ORDER_STATE_HISTORY_SQL),
    "related_products": (related.related_products, related.RELATED_PRODUCTS_SQL),
    "changed_customer_rows": (changes.changed_customer_rows, changes.CHANGED_CUSTOMER_ROWS_SQL),
    "extract_and_snapshot_union": (changes.extract_and_snapshot_union, changes.EXTRACT_AND_SNAPSHOT_UNION_SQL),
    "customer_change_feed": (changes.customer_change_feed, changes.CUSTOMER_CHANGE_FEED_SQL),
    "customer_change_counts": (changes.customer_change_counts, changes.CUSTOMER_CHANGE_COUNTS_SQL),
    "customer_merge_upsert": (changes.customer_merge_upsert, changes.CUSTOMER_MERGE_UPSERT_SQL),
    "customer_snapshot_refresh_sync": (
        changes.customer_snapshot_refresh_sync,
        changes.CUSTOMER_SNAPSHOT_REFRESH_SYNC_SQL,
    ),
    "product_lines_change_feed": (changes.product_lines_change_feed, changes.PRODUCT_LINES_CHANGE_FEED_SQL),
    "product_lines_merge_upsert": (changes.product_lines_merge_upsert, changes.PRODUCT_LINES_MERGE_UPSERT_SQL),
    "product_lines_refresh_sync": (changes.product_lines_refresh_sync, changes.PRODUCT_LINES_REFRESH_SYNC_SQL),
    "extract_key_validation": (changes.extract_key_validation, changes.EXTRACT_KEY_VALIDATION_SQL),
    "extract_snapshot_value_pairs": (
        changes.extract_snapshot_value_pairs,
        changes.EXTRACT_SNAPSHOT_VALUE_PAIRS_SQL,
    ),
    "customers_deleted_at_source": (changes.customers_deleted_at_source, changes.CUSTOMERS_DELETED_AT_SOURCE_SQL),
    "snapshot_customers_in_extract": (
        changes.snapshot_customers_in_extract,
        changes.SNAPSHOT_CUSTOMERS_IN_EXTRACT_SQL,
    ),
    "customers_without_equal_extract_row": (
        changes.customers_without_equal_extract_row,
        changes.CUSTOMERS_WITHOUT_EQUAL_EXTRACT_ROW_SQL,
    ),
    "order_updates_latest": (captures.order_updates_latest, captures.ORDER_UPDATES_LATEST_SQL),
    "order_updates_batch_upsert": (captures.order_updates_batch_upsert, captures.ORDERS_AFTER_UPDATES_SQL),
    "order_updates_change_feed": (captures.order_updates_change_feed, captures.ORDER_UPDATES_CHANGE_FEED_SQL),
    "order_updates_stream_upsert": (streaming.order_updates_stream_upsert, captures.ORDERS_AFTER_UPDATES_SQL),
    "cancelled_by_country_after_updates": (
        streaming.cancelled_by_country_after_updates,
        captures.CANCELLED_BY_COUNTRY_AFTER_UPDATES_SQL,
    ),
    "order_details_snapshot_write": (snapshots.order_details_snapshot_write, snapshots.ORDER_DETAILS_SNAPSHOT_SQL),
    "snapshot_read": (snapshots.snapshot_read, snapshots.PRODUCT_CATALOG_SNAPSHOT_SQL),
    "orders_snapshot_replace": (snapshots.orders_snapshot_replace, snapshots.SHIPPED_ORDERS_SNAPSHOT_SQL),
    "ingest_source_snapshots": (snapshots.ingest_source_snapshots, snapshots.INGEST_ROW_COUNTS_SQL),
    "result_table_publish": (orders.result_table_publish, orders.CANCELLED_BY_COUNTRY_SQL),
    "cancelled_orders": (orders.cancelled_orders, orders.CANCELLED_ORDERS_SQL),
    "shipped_orders_2005": (orders.shipped_orders_2005, orders.SHIPPED_ORDERS_2005_SQL),
    "orders_with_customers": (orders.orders_with_customers, orders.ORDERS_WITH_CUSTOMERS_SQL),
    "cancelled_orders_by_country_report": (
        orders.cancelled_orders_by_country_report,
        orders.CANCELLED_BY_COUNTRY_SQL,
    ),
    "top_country_by_cancellations": (orders.top_country_by_cancellations, orders.TOP_COUNTRY_BY_CANCELLATIONS_SQL),
    "top_two_countries_by_cancellations": (
        orders.top_two_countries_by_cancellations,
        orders.TOP_TWO_COUNTRIES_BY_CANCELLATIONS_SQL,
    ),
    "countries_ranked_by_orders": (orders.countries_ranked_by_orders, orders.COUNTRIES_RANKED_BY_ORDERS_SQL),
    "order_status_by_country": (orders.order_status_by_country, orders.ORDER_STATUS_BY_COUNTRY_SQL),
    "cancelled_lines_by_country": (orders.cancelled_lines_by_country, orders.CANCELLED_LINES_BY_COUNTRY_SQL),
    "cancelled_units_by_country": (orders.cancelled_units_by_country, orders.CANCELLED_UNITS_BY_COUNTRY_SQL),
    "customers_per_country": (orders.customers_per_country, orders.CUSTOMERS_PER_COUNTRY_SQL),
    "product_line_of_products": (revenue.product_line_of_products, revenue.PRODUCT_LINE_OF_PRODUCTS_SQL),
    "order_line_amounts": (revenue.order_line_amounts, revenue.ORDER_LINE_AMOUNTS_SQL),
    "order_lines_enriched": (revenue.order_lines_enriched, revenue.ENRICHED_LINES_SQL),
    "revenue_by_product_line_all_orders": (
        revenue.revenue_by_product_line_all_orders,
        revenue.REVENUE_BY_PRODUCT_LINE_ALL_ORDERS_SQL,
    ),
    "product_line_revenue_report": (revenue.product_line_revenue_report, revenue.REVENUE_BY_PRODUCT_LINE_2005_SQL),
    "top_product_line_by_revenue_2005": (
        revenue.top_product_line_by_revenue_2005,
        revenue.TOP_PRODUCT_LINE_BY_REVENUE_2005_SQL,
    ),
    "product_line_units_2005": (revenue.product_line_units_2005, revenue.PRODUCT_LINE_UNITS_2005_SQL),
    "revenue_by_line_year_status": (revenue.revenue_by_line_year_status, revenue.REVENUE_BY_LINE_YEAR_STATUS_SQL),
    "product_lines_preview": (revenue.product_lines_preview, revenue.PRODUCT_LINES_PREVIEW_SQL),
    "email_local_parts": (contacts.email_local_parts, contacts.EMAIL_LOCAL_PARTS_SQL),
    "staff_email_masks": (contacts.staff_email_masks, contacts.STAFF_EMAIL_MASKS_SQL),
    "email_local_part_replaced": (contacts.email_local_part_replaced, contacts.EMAIL_LOCAL_PART_REPLACED_SQL),
    "email_custom_transform": (contacts.email_custom_transform, contacts.EMAIL_CUSTOM_TRANSFORM_SQL),
    "contact_name_masks": (contacts.contact_name_masks, contacts.CONTACT_NAME_MASKS_SQL),
    "office_contacts_masked_report": (contacts.office_contacts_masked_report, contacts.OFFICE_CONTACTS_MASKED_SQL),
    "japan_sales_rep_contacts": (contacts.japan_sales_rep_contacts, contacts.JAPAN_SALES_REP_CONTACTS_SQL),
    "order_reference_check": (checks.order_reference_check, checks.ORDER_REFERENCE_CHECK_SQL),
    "end_to_end_refresh_and_report": (end_to_end.end_to_end_refresh_and_report, end_to_end.FLOW_TABLE_COUNTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(data_root, request):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, sf_dir, con, name):
    job, sql = CASES[name]
    cols, got = rows_of(job(spark, sf_dir))
    want_cols, want = sql_rows(con, sql)
    assert cols == want_cols
    assert got == want
