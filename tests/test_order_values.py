"""Order values from stored summaries, compared with the ranks of all orders."""

import collections
import datetime as dt
import os

import pytest

from snapmart.plans.order_values import LEVELS, monthly_summaries, order_value_quantiles, typical_values
from snapmart.sources.tables import SourceTables
from tests.support import duck

ORDER_VALUES_SQL = """
SELECT c.country, o.order_date, CAST(coalesce(l.value, 0) AS DOUBLE)
FROM shop_orders o JOIN shop_customers c ON c.customer_number = o.customer_number
LEFT JOIN (SELECT order_number, sum(quantity_ordered * price_each) AS value FROM (SELECT DISTINCT * FROM order_details) d
           GROUP BY order_number) l ON l.order_number = o.order_number
"""


def check(values, row):
    assert row.order_count == len(values)
    for name, level in LEVELS.items():
        assert sum(v < row[name] for v in values) / len(values) <= level + 0.01
        assert sum(v <= row[name] for v in values) / len(values) >= level - 0.01


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_quantiles_have_nearly_the_right_rank(spark, data_root, folder):
    values = collections.defaultdict(list)
    for country, day, value in duck(os.path.join(data_root, folder)).sql(ORDER_VALUES_SQL).fetchall():
        values[country, day.year].append(value)
    found = order_value_quantiles(spark, os.path.join(data_root, folder)).collect()
    assert {(r.country, r.order_year) for r in found} == set(values)
    for row in found:
        check(values[row.country, row.order_year], row)


def test_any_run_of_months_is_answered(spark, data_root):
    t = SourceTables(spark, os.path.join(data_root, "sf0.1"))
    first, last = dt.date(2003, 11, 1), dt.date(2004, 4, 1)
    summaries = monthly_summaries(t.shop_orders, t.order_details, t.shop_customers)
    (row,) = typical_values(summaries, first=first, last=last).collect()
    rows = duck(os.path.join(data_root, "sf0.1")).sql(ORDER_VALUES_SQL).fetchall()
    check([v for _, day, v in rows if first <= day < dt.date(2004, 5, 1)], row)
    assert typical_values(summaries.limit(0), "country").count() == 0
