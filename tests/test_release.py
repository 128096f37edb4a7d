"""Released customer data: every combination is large enough, cannot be cut further, and nobody is left out."""

import collections
import os

import pytest

from snapmart.plans import release
from tests.support import duck


def lowest_first(value):
    return () if value is None else (value,)


def can_be_cut(values, least=10):
    counts = sorted(collections.Counter(map(lowest_first, values)).items())
    below = 0
    for _, n in counts[:-1]:
        below += n
        if below >= least and len(values) - below >= least:
            return True
    return False


@pytest.mark.parametrize(("folder", "task_rows"), [("sf0.01", release.TASK_ROWS), ("sf0.001", 60), ("odd", release.TASK_ROWS)])
def test_combinations_are_as_small_as_allowed(spark, data_root, monkeypatch, folder, task_rows):
    monkeypatch.setattr(release, "TASK_ROWS", task_rows)
    folder = os.path.join(data_root, folder)
    found = [tuple(r) for r in release.customers_for_release(spark, folder).collect()]
    people = duck(folder).sql(
        "SELECT country, credit_limit, (SELECT count(*) FROM shop_orders o WHERE o.customer_number = c.customer_number) FROM shop_customers c"
    ).fetchall()
    combinations = collections.defaultdict(list)
    for *ranges, orders in found:
        combinations[tuple(ranges)].append(orders)
    assert len(found) == len(people)
    assert len(combinations) > 1
    for (a, b, c, d), orders in combinations.items():
        inside = [
            p for p in people
            if lowest_first(a) <= lowest_first(p[0]) <= lowest_first(b) and lowest_first(c) <= lowest_first(p[1]) <= lowest_first(d)
        ]
        assert len(inside) >= 10
        assert sorted(p[2] for p in inside) == sorted(orders)
        countries, credits = [p[0] for p in inside], [p[1] for p in inside]
        assert {lowest_first(a), lowest_first(b)} == {f(map(lowest_first, countries)) for f in (min, max)}
        assert {lowest_first(c), lowest_first(d)} == {f(map(lowest_first, credits)) for f in (min, max)}
        assert not can_be_cut(countries) and not can_be_cut(credits)
