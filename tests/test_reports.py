import datetime as dt
from decimal import Decimal

import pytest

from snapmart.plans.contacts import office_contacts
from snapmart.plans.orders import cancelled_line_measures, orders_per_country, ranked
from snapmart.plans.revenue import line_totals, shipped_2005

# Small invented tables that reproduce the published answers and edge cases.
CUSTOMERS = [(1, "New Zealand"), (2, "New Zealand"), (3, "Spain"), (4, "USA"), (5, None)]
ORDERS = [
    (10, 1, "Cancelled", "2004-03-01"),
    (11, 2, "Cancelled", "2005-02-01"),
    (12, 3, "Cancelled", "2004-06-01"),
    (13, 4, "cancelled", "2004-06-01"),
    (14, 99, "Cancelled", "2004-06-01"),
    (15, 5, "Cancelled", "2004-06-01"),
    (20, 4, "Shipped", "2005-01-01"),
    (21, 3, "Shipped", "2005-12-31"),
    (22, 4, "Shipped", "2004-12-31"),
    (23, 4, "Shipped", "2006-01-01"),
    (24, 4, "On Hold", "2005-06-01"),
]
LINES = [
    (10, "P1", 1, "10.00"),
    (11, "P1", 2, "10.00"),
    (12, "P1", 20, "10.00"),
    (12, "P2", 30, "5.00"),
    (12, "P3", 1, "1.00"),
    (20, "P1", 3000, "200.00"),
    (21, "P1", 3, "1222.33"),
    (21, "P2", 5000, "2.00"),
    (21, "P3", 7, "1.00"),
    (22, "P1", 1, "1.00"),
    (23, "P1", 1, "1.00"),
    (24, "P1", 1, "1.00"),
]
PRODUCTS = [("P1", "Classic Cars"), ("P2", "Motorcycles"), ("P3", "Unlisted")]
LINE_NAMES = ["Classic Cars", "Motorcycles", "Planes", "Ships", "Trains", "Trucks and Buses", "Vintage Cars"]


@pytest.fixture(params=["broadcast", "shuffled"])
def plan_kind(spark, request):
    """Run each report with the planner's own joins, and with none of them broadcast."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    if request.param == "shuffled":
        for k in keys:
            spark.conf.set(k, "-1")
    yield request.param
    for k in keys:
        spark.conf.unset(k)


@pytest.fixture(scope="module")
def tables(spark):
    customers = spark.createDataFrame(CUSTOMERS, "customer_number bigint, country string")
    orders = spark.createDataFrame(
        [(o, c, s, dt.date.fromisoformat(d)) for o, c, s, d in ORDERS],
        "order_number bigint, customer_number bigint, status string, order_date date",
    )
    lines = spark.createDataFrame(
        [(o, p, q, Decimal(x)) for o, p, q, x in LINES],
        "order_number bigint, product_code string, quantity_ordered int, price_each decimal(10,2)",
    )
    products = spark.createDataFrame(PRODUCTS, "product_code string, product_line string")
    product_lines = spark.createDataFrame([(n, "d") for n in LINE_NAMES], "product_line string, text_description string")
    return customers, orders, lines, products, product_lines


def test_cancelled_orders_by_country(plan_kind, tables):
    customers, orders, *_ = tables
    got = [tuple(r) for r in ranked(orders_per_country(orders, customers), "count").collect()]
    assert got == [("New Zealand", 2), ("Spain", 1), (None, 1)]


def test_cancelled_lines_and_units(plan_kind, tables):
    customers, orders, lines, *_ = tables
    m = cancelled_line_measures(orders, customers, lines)
    assert [tuple(r) for r in ranked(m.select("country", "line_count"), "line_count").collect()] == [
        ("Spain", 3),
        ("New Zealand", 2),
    ]
    assert [tuple(r) for r in ranked(m.select("country", "unit_count"), "unit_count").collect()] == [
        ("Spain", 51),
        ("New Zealand", 3),
    ]


def test_revenue_by_product_line_2005(plan_kind, tables):
    _, orders, lines, products, product_lines = tables
    totals = line_totals(lines, shipped_2005(orders), products, product_lines)
    by_revenue = ranked(totals.select("product_line", "revenue"), "revenue", "product_line").collect()
    assert [tuple(r) for r in by_revenue] == [
        ("Classic Cars", Decimal("603666.99")),
        ("Motorcycles", Decimal("10000.00")),
    ]
    by_units = ranked(totals.select("product_line", "units"), "units", "product_line").collect()
    assert [tuple(r) for r in by_units] == [("Motorcycles", 5000), ("Classic Cars", 3003)]
    assert totals.schema["revenue"].dataType.simpleString() == "decimal(31,2)"


def test_repeated_lines_count_once(plan_kind, spark, tables):
    _, orders, lines, products, product_lines = tables
    doubled = lines.unionByName(lines)
    a = line_totals(doubled, shipped_2005(orders), products, product_lines).collect()
    b = line_totals(lines, shipped_2005(orders), products, product_lines).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_office_contacts(spark):
    # Names and addresses are invented for the test.
    staff = spark.createDataFrame(
        [
            ("Ana", "One", "mabcdi@example.com", "5"),
            ("Bo", "Two", "yabco@example.com", "5"),
            ("Cy", "Three", "other@example.com", "1"),
            ("Di", "Four", None, " 5"),
        ],
        "first_name string, last_name string, email string, office_code string",
    )
    got = [tuple(r) for r in office_contacts(staff).orderBy("first_name").collect()]
    assert got == [("Ana", "One", "m****i@example.com"), ("Bo", "Two", "y***o@example.com")]
    assert office_contacts(staff).columns == ["first_name", "last_name", "e-mail"]


def test_role_contacts_in_country(spark):
    from snapmart.plans.contacts import role_contacts_in_country

    # Staff and offices are made up for the test.
    staff = spark.createDataFrame(
        [
            ("Ana", "One", "ana.one@example.com", "5", "Sales Rep"),
            ("Bo", "Two", "bo@example.com", " 5", "Sales Rep"),
            ("Cy", "Three", "cy.three@example.com", "5", "VP Sales"),
            ("Di", "Four", None, "5", "Sales Rep"),
            ("Ed", "Five", "ed.five@example.com", "1", "Sales Rep"),
            ("Fe", "Six", "fe@example.com", None, "Sales Rep"),
        ],
        "first_name string, last_name string, email string, office_code string, job_title string",
    )
    offices = spark.createDataFrame([("5", "Japan"), ("1", "USA")], "office_code string, country string")
    got = sorted(tuple(r) for r in role_contacts_in_country(staff, offices, "Japan", "Sales Rep").collect())
    assert got == sorted([("Ana", "One", "a*****e@example.com"), ("Di", "Four", None)])
