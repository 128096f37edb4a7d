"""The as-of join against a search of the whole history for each row."""

import datetime as dt
import random

from snapmart.operators.asof import with_latest


def test_latest_entry_as_by_searching_the_whole_history(spark):
    rng = random.Random(1)
    day = lambda: rng.choice([None, *(dt.date(2004, 1, 1) + dt.timedelta(days=rng.randint(0, 400)) for _ in range(30))])
    history = [(rng.choice([1, 1, 1, 2, 3, None]), day(), n, "x") for n in range(150)]
    history += [(1, history[0][1], 900, "x"), history[5]]
    rows = [(rng.choice([1, 1, 2, 3, 4, None]), day(), n) for n in range(200)]
    found = with_latest(
        spark.createDataFrame(rows, "k int, paid date, n int"),
        spark.createDataFrame(history, "k int, placed date, number int, paid string"),
        "k",
        at="paid",
        since="placed",
        number="number",
    )
    assert found.columns == ["k", "paid", "n", "number", "placed"]
    want = []
    for key, at, n in rows:
        known = [(since, number) for k, since, number, _ in history if k == key is not None and since and at and since <= at]
        since, number = max(known, default=(None, None))
        want.append((key, at, n, number, since))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[2]) == want
